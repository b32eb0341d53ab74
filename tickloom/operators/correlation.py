"""Pairwise return correlations between symbols, and the co-movement groups derived from them."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
)

from tickloom.functions.vectors import dense_returns, flatten_lists
from tickloom.operators.cleaning import filter_positive_records
from tickloom.operators.components import find_connected_components
from tickloom.operators.returns import build_return_vectors
from tickloom.operators.reuse import materialize

# Returns with a range below this tolerance are treated as constant, so their correlation is undefined.
_CONSTANT_RANGE_TOLERANCE = 1e-12
_BLOCK_CELLS = 1 << 22


def compute_pairwise_correlations(
    archive: DataFrame, min_hours: int = 12, block_size: int = 256
) -> DataFrame:
    """Compute the Pearson correlation of hourly returns for symbol pairs sharing at least ``min_hours`` hours.

    A self-join on the hour would produce a row per pair and hour. Instead, symbols are hash-partitioned into blocks
    that fit in a task, and each block pair takes a few matrix products. Pairs only become rows in the output.
    """
    vectors = materialize(build_return_vectors(archive, min_hours))
    num_symbols, max_length = vectors.agg(count("*"), F.max(size("hours"))).first()
    num_blocks = max(
        1,
        math.ceil(num_symbols / block_size),
        math.ceil(num_symbols * (max_length or 0) / _BLOCK_CELLS),
    )

    def correlate_blocks(block_pair: tuple, table: pa.Table) -> pa.Table:
        left, right = (
            table.filter(pc.equal(table["block"], block)) for block in block_pair
        )
        hours = np.unique(flatten_lists(table["hours"]))
        shared_hours, correlation = _correlate(
            dense_returns(left, hours), dense_returns(right, hours), min_hours
        )
        has_min_overlap = shared_hours >= min_hours
        i, j = np.nonzero(
            np.triu(has_min_overlap, 1)
            if block_pair[0] == block_pair[1]
            else has_min_overlap
        )
        symbols = left["symbol"].take(i), right["symbol"].take(j)
        columns = {
            "symbol_a": pc.min_element_wise(*symbols),
            "symbol_b": pc.max_element_wise(*symbols),
            "shared_hours": shared_hours[i, j],
            "correlation": pa.array(correlation[i, j], from_pandas=True),
        }
        return pa.table(columns)

    return (
        vectors.withColumn("block", pmod(F.hash("symbol"), lit(num_blocks)))
        .withColumn("partner", explode(sequence(lit(0), lit(num_blocks - 1))))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .groupBy("low", "high")
        .applyInArrow(
            correlate_blocks,
            "symbol_a string, symbol_b string, shared_hours bigint, correlation double",
        )
    )


def _correlate(
    left: np.ndarray, right: np.ndarray, min_hours: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the overlap count and correlation for each pair of left and right rows, treating NaN as missing."""
    mask_x, mask_y = (~np.isnan(side) * 1.0 for side in (left, right))
    x, y = (
        np.nan_to_num(side - np.nanmean(side, axis=1, keepdims=True))
        for side in (left, right)
    )
    overlap = mask_x @ mask_y.T
    sum_x = x @ mask_y.T
    sum_y = mask_x @ y.T
    sum_sq_x = x**2 @ mask_y.T
    sum_sq_y = mask_x @ y.T**2
    with np.errstate(divide="ignore", invalid="ignore"):
        centered_ss_x = sum_sq_x - sum_x**2 / overlap
        centered_ss_y = sum_sq_y - sum_y**2 / overlap
        correlation = (x @ y.T - sum_x * sum_y / overlap) / np.sqrt(
            centered_ss_x * centered_ss_y
        )

    # Near-constant returns over the shared hours cause catastrophic cancellation, so recompute those pairs directly.
    tolerance = overlap * _CONSTANT_RANGE_TOLERANCE**2
    is_unstable = (centered_ss_x <= 1e-4 * sum_sq_x + tolerance) | (
        centered_ss_y <= 1e-4 * sum_sq_y + tolerance
    )
    correlation[is_unstable] = np.nan
    non_constant = (
        np.nanmax(side, axis=1) - np.nanmin(side, axis=1) >= _CONSTANT_RANGE_TOLERANCE
        for side in (left, right)
    )
    for i, j in np.argwhere(
        is_unstable & (overlap >= min_hours) & np.outer(*non_constant)
    ):
        paired_returns = np.stack([left[i], right[j]])[:, mask_x[i] * mask_y[j] > 0]
        if np.ptp(paired_returns, axis=1).min() >= _CONSTANT_RANGE_TOLERANCE:
            correlation[i, j] = np.corrcoef(paired_returns)[0, 1]
    return overlap.astype(np.int64), np.clip(correlation, -1, 1)


def find_comovement_groups(
    archive: DataFrame, min_correlation: float = 0.6, min_hours: int = 36
) -> DataFrame:
    """Group symbols into connected components of the correlation graph, each labeled with its minimum symbol."""
    pairs = compute_pairwise_correlations(archive, min_hours).where(
        col("correlation") >= min_correlation
    )
    edges = materialize(pairs.select("symbol_a", "symbol_b"))
    symbol_attributes = (
        filter_positive_records(archive)
        .select("symbol")
        .unionByName(
            find_connected_components(edges).toDF("symbol", "leader"),
            allowMissingColumns=True,
        )
        .unionByName(
            edges.select(
                explode(array(*edges.columns)).alias("symbol"), lit(True).alias("link")
            ),
            allowMissingColumns=True,
        )
    )
    members = materialize(
        symbol_attributes.groupBy("symbol").agg(
            coalesce(F.min("leader"), "symbol").alias("group_symbol"),
            count("link").alias("link_count"),
        )
    )
    group_sizes = members.groupBy("group_symbol").agg(count("*").alias("group_size"))
    return members.join(group_sizes, "group_symbol").select(
        "symbol", "group_symbol", "group_size", "link_count"
    )
