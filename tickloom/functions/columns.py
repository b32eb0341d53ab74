"""General column helpers."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    explode_outer,
    max_by,
    min_by,
    struct,
    try_divide,
)

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_finite(col: ColumnOrName) -> Column:
    """Check that a value is neither infinite nor NaN, which Spark orders above infinity. Nulls propagate."""
    return F.abs(col) < math.inf


def percent_change(old_price: ColumnOrName, new_price: ColumnOrName) -> Column:
    """Return the signed percentage change between two prices, or null if ``old_price`` is zero."""
    return try_divide(as_column(new_price) - as_column(old_price), old_price) * 100


def first_by(col: ColumnOrName, order_by: Sequence[str]) -> Column:
    """Aggregate function: return ``col`` from the first row of the group, ordered by ``order_by``."""
    return min_by(col, struct(*order_by))


def last_by(col: ColumnOrName, order_by: Sequence[str]) -> Column:
    """Aggregate function: return ``col`` from the last row of the group, ordered by ``order_by``."""
    return max_by(col, struct(*order_by))


def evaluate_once(col: Column) -> Column:
    """Wrap an expression so that it is evaluated only once per row.

    Spark inlines an ordinary expression into every filter that references it. Generators are not inlined, so this
    prevents repeated evaluation of expensive expressions such as JSON parsing.
    """
    return explode_outer(array(col))
