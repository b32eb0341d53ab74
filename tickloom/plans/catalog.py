"""Catalog of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickloom.plans import (
    alerts,
    estimates,
    feed,
    market,
    models,
    prices,
    reports,
    signals,
    streams,
    topics,
    windows,
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            feed,
            topics,
            windows,
            alerts,
            reports,
            prices,
            signals,
            market,
            estimates,
            models,
            streams,
        )
        for name, function in vars(module).items()
        if inspect.getmodule(function) is module
        and inspect.isfunction(function)
        and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the query's DuckDB reference SQL, or ``None`` if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
