"""Maintain compact daily sketches so that longer periods can be queried without rescanning the trades."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickloom.functions.clock import date_literal
from tickloom.operators import sketches
from tickloom.operators.reuse import materialize
from tickloom.sources.store import Table, get_partition_values


def add_price_sketches(trades: DataFrame, load_id: str, location: str) -> Table:
    """Merge a batch of trades into the sketch table for :func:`~tickloom.operators.sketches.estimate_price_quantiles`."""
    return _add(
        sketches.build_price_sketches(trades),
        sketches.merged_price_sketches,
        "trade_day",
        load_id,
        location,
    )


def add_distinct_sketches(trades: DataFrame, load_id: str, location: str) -> Table:
    """Merge a batch of trades into the sketch table for :func:`~tickloom.operators.sketches.estimate_distinct_counts`."""
    return _add(
        sketches.build_distinct_sketches(trades),
        sketches.merged_distinct_sketches,
        "arrival_day",
        load_id,
        location,
    )


def _add(
    new_sketches: DataFrame,
    merge: Callable[..., DataFrame],
    day_column: str,
    load_id: str,
    location: str,
) -> Table:
    """Upsert one sketch per symbol and day, rewriting only the affected partitions. Idempotent per ``load_id``."""
    table = Table(new_sketches.sparkSession, location, [day_column])
    applied_loads = table.marks.get("loads", [])
    if load_id in applied_loads:
        return table
    if not table.version:
        return table.replace(
            new_sketches.hint("rebalance", day_column), loads=[load_id]
        )
    new_sketches = materialize(new_sketches)
    days = get_partition_values(new_sketches, day_column)
    is_affected = col(day_column).isin(
        [date_literal(day) for day in days if day]
    ) | col(day_column).isNull() & (None in days)
    merged = merge(
        table.read().filter(is_affected).unionByName(new_sketches), "symbol", day_column
    )
    return table.replace_partitions(
        merged.hint("rebalance", day_column), days, loads=[*applied_loads, load_id]
    )
