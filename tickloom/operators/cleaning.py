"""Validation, deduplication and ordering rules for trades and archived window records.

Symbols are always matched exactly. Trades are not deduplicated: the feed has no trade id, so a redelivered trade is
indistinguishable from a separate trade with the same values.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct

from tickloom.functions.clock import is_in_date_range, millis_to_utc_date
from tickloom.functions.columns import is_finite

TRADE_ORDER = ("trade_ms", "record_id")
RECORD_ORDER = ("bucket_ms", "record_id")


def sort_key_within_span(df: DataFrame, time_col: str, span_ms: int) -> Column:
    """Build a sort key for ``min_by`` and ``max_by`` that orders rows by time and id within an epoch-aligned span.

    A struct key forces a sort aggregate, whereas a numeric key allows a hash aggregate. Time and id are therefore
    packed into one long whenever the id range fits. Measuring that range triggers a scan of ``record_id``.
    """
    min_id, max_id = df.agg(F.min("record_id"), F.max("record_id")).first()
    if min_id is None:
        return col(time_col)
    id_range = max_id - min_id + 1
    if id_range * span_ms >= 2**63:
        return struct(time_col, "record_id")
    return pmod(time_col, lit(span_ms)) * id_range + (col("record_id") - min_id)


def is_valid_trade() -> Column:
    """Check that a trade has all required fields and finite values. A null price or volume propagates as null."""
    return (
        col("symbol").isNotNull()
        & col("trade_ms").isNotNull()
        & is_finite("price")
        & is_finite("volume")
    )


def filter_valid_trades(trades: DataFrame) -> DataFrame:
    """Return complete trades with finite values, including zero and negative ones."""
    return trades.filter(is_valid_trade())


def filter_positive_trades(trades: DataFrame) -> DataFrame:
    """Return valid trades with a positive price and volume, for metrics that divide or weight by them."""
    return filter_valid_trades(trades).filter((col("price") > 0) & (col("volume") > 0))


def with_trade_day(trades: DataFrame) -> DataFrame:
    """Add the UTC date of each trade, dropping trades whose timestamp is outside the supported date range."""
    return trades.filter(is_in_date_range("trade_ms")).withColumn(
        "trade_day", millis_to_utc_date("trade_ms")
    )


def in_basket(df: DataFrame, instruments: DataFrame) -> DataFrame:
    """Return the rows whose symbol belongs to the configured basket."""
    return df.join(
        instruments.filter("in_basket").select("symbol"), "symbol", "left_semi"
    ).select(df.columns)


def is_valid_record() -> Column:
    """Check that an archived window record has a symbol, at least one trade and finite values."""
    has_finite_prices = (
        is_finite("avg_price") & is_finite("min_price") & is_finite("max_price")
    )
    return (
        has_finite_prices
        & is_finite("total_volume")
        & (col("trade_count") > 0)
        & col("symbol").isNotNull()
    )


def filter_valid_records(archive: DataFrame) -> DataFrame:
    """Return valid archive records. Duplicates are not removed; see :func:`deduplicate_records`."""
    return archive.filter(is_valid_record())


def filter_positive_records(archive: DataFrame) -> DataFrame:
    """Return valid archive records with a positive average price, for metrics based on ratios and logarithms."""
    return filter_valid_records(archive).filter(col("avg_price") > 0)


def deduplicate_records(records: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate archived records, returning the id, symbol, bucket and the given columns.

    Rows with the same id are exact duplicates, so ``distinct`` is sufficient and also deduplicates map-side before
    the shuffle. Metrics that only use min, max or last values don't need this step.
    """
    return records.select("record_id", "symbol", "bucket_ms", *columns).distinct()
