"""Cross-venue prices and cash valuations, computed from trades and each symbol's base and quote assets.

The instruments table has no broadcast hint: Spark broadcasts it when its measured size allows, and otherwise
falls back to a shuffle join and splits skewed partitions.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lead,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    stack,
    struct,
    when,
)

from tickloom.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    floor_div,
    floor_to_multiple,
    millis_to_utc_date,
)
from tickloom.functions.columns import percent_change
from tickloom.operators.cleaning import (
    TRADE_ORDER,
    sort_key_within_span,
    filter_positive_trades,
    with_trade_day,
)
from tickloom.operators.reuse import prepare_lookup_join, materialize
from tickloom.settings import WINDOW_SECONDS, window_millis

_PAIR_KEY = ["base_asset", "quote_asset"]


def compute_venue_spreads(
    trades: DataFrame, instruments: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Return the venues with the lowest and highest last price for each pair and window with multiple venues."""
    price = col("price")
    window_ms = window_millis(window_seconds)
    return (
        filter_positive_trades(trades)
        .join(instruments.select("symbol", "venue", *_PAIR_KEY).dropna(), "symbol")
        .groupBy(
            floor_to_multiple("trade_ms", window_ms).alias("bucket_ms"),
            *_PAIR_KEY,
            "venue"
        )
        .agg(
            max_by(price, sort_key_within_span(trades, "trade_ms", window_ms)).alias(
                "price"
            )
        )
        .groupBy("bucket_ms", *_PAIR_KEY)
        .agg(
            count("*").alias("venue_count"),
            min_by("venue", struct(price, "venue")).alias("low_venue"),
            F.min(price).alias("low_price"),
            min_by("venue", struct(-price, "venue")).alias("high_venue"),
            F.max(price).alias("high_price"),
        )
        .filter(col("venue_count") > 1)
        .select(
            *_PAIR_KEY,
            "bucket_ms",
            "venue_count",
            "low_venue",
            "low_price",
            "high_venue",
            "high_price"
        )
        .withColumn("spread_percent", percent_change("low_price", "high_price"))
    )


def cash_turnover(
    trades: DataFrame,
    instruments: DataFrame,
    cash_asset: str,
    max_rate_age_ms: int = HOUR,
) -> DataFrame:
    """Compute daily cash turnover per symbol, valuing each trade at the latest cash price of its quote asset.

    This is an as-of join implemented as a union and a window function. Trades are pre-aggregated per symbol and
    millisecond. Those that set an asset's rate and those that need it share a partition per minute, along with that
    minute's opening rate. Symbols that neither set nor need a rate are aggregated directly per day.
    """
    rate_roles = prepare_lookup_join(_classify_rate_roles(instruments, cash_asset))
    enriched_trades = with_trade_day(filter_positive_trades(trades)).join(
        rate_roles, "symbol", "left"
    )
    time_key = when(
        col("asset").isNull(), floor_to_multiple("trade_ms", DAY)
    ).otherwise(col("trade_ms"))
    ticks = (
        enriched_trades.groupBy(
            "symbol", "asset", "in_cash", time_key.alias("trade_ms")
        )
        .agg(
            count("*").alias("trades"),
            F.sum(col("price") * col("volume")).alias("turnover"),
            max_by("price", "record_id").alias("price"),
            F.max("record_id").alias("record_id"),
        )
        .withColumn("minute", floor_div("trade_ms", MINUTE))
    )
    opening_rates = _forward_fill_rates(
        enriched_trades,
        sort_key_within_span(trades, "trade_ms", MINUTE),
        max_rate_age_ms,
    )
    as_of_window = Window.partitionBy("minute", coalesce("asset", "symbol")).orderBy(
        "trade_ms"
    )
    is_fresh = col("asset").isNotNull() & (
        col("latest.trade_ms") >= col("trade_ms") - max_rate_age_ms
    )
    rate = when(col("in_cash"), 1.0).when(is_fresh, col("latest.price"))
    return (
        ticks.unionByName(opening_rates, allowMissingColumns=True)
        .withColumn(
            "latest",
            F.max(when(_is_rate_source(), struct(*TRADE_ORDER, "price"))).over(
                as_of_window
            ),
        )
        .filter(col("symbol").isNotNull())
        .groupBy("symbol", millis_to_utc_date("trade_ms").alias("trade_day"))
        .agg(
            F.sum("trades").alias("trade_count"),
            F.sum(when(rate.isNull(), col("trades")).otherwise(0)).alias(
                "unpriced_trades"
            ),
            F.sum(col("turnover") * rate).alias("cash_turnover"),
        )
    )


def _classify_rate_roles(instruments: DataFrame, cash_asset: str) -> DataFrame:
    """Flag each symbol as quoted ``in_cash`` or not, with the ``asset`` whose rate it sets or needs, respectively."""
    is_cash_quoted = col("quote_asset") == cash_asset
    quote_assets = instruments.select(
        col("quote_asset").alias("base_asset"), lit(True).alias("is_needed")
    ).distinct()
    rate_asset = when(~is_cash_quoted, col("quote_asset")).when(
        is_cash_quoted & col("is_needed"), col("base_asset")
    )
    flagged_instruments = instruments.join(quote_assets, "base_asset", "left")
    return flagged_instruments.select(
        "symbol", is_cash_quoted.alias("in_cash"), rate_asset.alias("asset")
    )


def _is_rate_source() -> Column:
    return col("in_cash") & col("asset").isNotNull()


def _forward_fill_rates(
    enriched_trades: DataFrame, sort_key: Column, max_age_ms: int
) -> DataFrame:
    """Forward-fill each minute's last rate per asset into later minutes until it is replaced or expires."""
    minute = col("minute")
    next_rate_minute = lead(minute).over(
        Window.partitionBy("asset", "trade_day").orderBy(minute)
    )
    return (
        enriched_trades.filter(_is_rate_source())
        .groupBy(
            "asset",
            "in_cash",
            "trade_day",
            floor_div("trade_ms", MINUTE).alias("minute"),
        )
        .agg(
            F.max("trade_ms").alias("trade_ms"),
            max_by("price", sort_key).alias("price"),
        )
        .withColumn(
            "until",
            least(next_rate_minute, floor_div(col("trade_ms") + max_age_ms, MINUTE)),
        )
        .filter(col("until") > minute)
        .withColumn("minute", explode(sequence(minute + 1, "until")))
        .drop("trade_day", "until")
    )


def compute_asset_prices(
    trades: DataFrame, instruments: DataFrame, cash_asset: str
) -> DataFrame:
    """Compute each asset's closing cash price per UTC day via the shortest path of pairs traded that day.

    Ties between equally short paths go to the pair with the most trades. This is a breadth-first search from the
    cash asset, run for all days at once; unreachable assets have a null price.
    """
    pairs = instruments.filter(col("base_asset") != col("quote_asset")).select(
        "symbol", *_PAIR_KEY
    )
    directions = stack(lit(2), *_PAIR_KEY, lit(True), *reversed(_PAIR_KEY), lit(False))
    edges = materialize(
        with_trade_day(filter_positive_trades(trades))
        .groupBy("trade_day", "symbol")
        .agg(
            max_by("price", sort_key_within_span(trades, "trade_ms", DAY)).alias(
                "price"
            ),
            count("*").alias("trades"),
        )
        .join(pairs, "symbol")
        .select(
            "trade_day",
            "symbol",
            "price",
            "trades",
            directions.alias("asset", "nearer", "is_base"),
        )
    )
    node_key = ["trade_day", "asset"]
    assets = edges.select(node_key).distinct()
    price = col("price")
    parent_price = col("cash_price")
    route = struct(
        col("symbol").alias("via_symbol"),
        when(col("is_base"), parent_price * price)
        .otherwise(parent_price / price)
        .alias("cash_price"),
    )
    root_columns = {
        "hops": lit(0),
        "via_symbol": lit(None).cast("string"),
        "cash_price": lit(1.0),
    }
    frontiers = [assets.filter(col("asset") == cash_asset).withColumns(root_columns)]
    while len(frontiers) == 1 or not frontiers[-1].isEmpty():
        # Edges are bidirectional, so any visited neighbour of the current frontier is in one of the last two frontiers.
        next_frontier = (
            edges.join(
                frontiers[-1].withColumnRenamed("asset", "nearer"),
                ["trade_day", "nearer"],
            )
            .join(reduce(DataFrame.union, frontiers[-2:]), node_key, "left_anti")
            .groupBy(node_key)
            .agg(min_by(route, struct(-col("trades"), "symbol")).alias("route"))
        )
        frontiers.append(
            materialize(
                next_frontier.select(
                    *node_key, lit(len(frontiers)).alias("hops"), "route.*"
                )
            )
        )
    return assets.join(reduce(DataFrame.union, frontiers), node_key, "left")
