"""Extract common factors from hourly returns using PCA, with symbols as variables and hours as observations.

The return matrix stays distributed by symbol, and no symbol-by-symbol matrix is materialized. The factor time series
are computed by block Krylov iteration, in which each pass multiplies the data by a tall-and-skinny block of trial
vectors. Only these blocks, whose size is bounded by the number of hours, are collected to the driver.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode

from tickloom.functions.batches import split_batches
from tickloom.functions.vectors import dense_returns
from tickloom.operators.returns import build_return_vectors
from tickloom.operators.reuse import materialize

_MAX_HOURS = 1 << 18
_MAX_DENSE_CELLS = 1 << 22
_TOLERANCE = 1e-7
_MAX_ITERATIONS = 200


def compute_principal_factors(
    archive: DataFrame,
    num_factors: int = 3,
    min_returns: int = 12,
    block_cells: int = 1 << 18,
) -> DataFrame:
    """Return each symbol's loadings on the leading factors and each factor's explained variance ratio.

    Missing returns are filled with zero, and each symbol is centred but not scaled. A block holds about ``block_cells``
    values; a history short enough for the block to be square is solved exactly in one pass.
    """
    vectors_df = materialize(build_return_vectors(archive, min_returns))
    hour_rows = vectors_df.select(explode("hours")).distinct().take(_MAX_HOURS + 1)
    if len(hour_rows) > _MAX_HOURS:
        raise ValueError(
            f"the returns cover more than {_MAX_HOURS} hours; fit shorter periods separately"
        )
    hours = np.sort([row[0] for row in hour_rows])
    eigenvalues, eigenvectors, trace = _compute_top_eigenpairs(
        vectors_df, hours, num_factors, block_cells
    )

    def compute_loadings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, returns in _iter_centred_returns(batches, hours):
            symbol_indices, factor_indices = np.indices(
                (len(batch), len(eigenvalues))
            ).reshape(2, -1)
            columns = {
                "symbol": batch["symbol"].take(symbol_indices),
                "factor_no": factor_indices.astype(np.int32) + 1,
                "loading": (returns @ eigenvectors / np.sqrt(eigenvalues)).ravel(),
                "variance_share": eigenvalues[factor_indices] / trace,
            }
            yield pa.record_batch(columns)

    return vectors_df.mapInArrow(
        compute_loadings,
        "symbol string, factor_no int, loading double, variance_share double",
    )


def _compute_top_eigenpairs(
    vectors_df: DataFrame, hours: np.ndarray, num_factors: int, block_cells: int
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the largest nonzero eigenvalues of the hour-by-hour Gram matrix, their eigenvectors, and its trace."""
    basis = products = np.empty((len(hours), 0))
    if not len(hours):
        return np.empty(0), basis, 0.0
    block_width = min(len(hours), max(4 * num_factors, block_cells // len(hours)))
    trial_vectors = np.random.default_rng(0).standard_normal((len(hours), block_width))
    for _ in range(_MAX_ITERATIONS):
        block = np.linalg.qr(np.hstack([basis, trial_vectors]))[0][:, basis.shape[1] :]
        block_product, trace = _gram_product(vectors_df, hours, block)
        basis = np.hstack([basis, block])
        products = np.hstack([products, block_product])
        eigenvalues, rotation = np.linalg.eigh(basis.T @ products)
        eigenvalues = eigenvalues[::-1][: 3 * block_width]
        rotation = rotation[:, ::-1][:, : 3 * block_width]
        basis = basis @ rotation
        products = products @ rotation
        trial_vectors = (products - basis * eigenvalues)[:, :block_width]
        nonzero = np.flatnonzero(
            eigenvalues[:num_factors] > max(1e-10 * eigenvalues[0], 1e-24)
        )
        if (
            np.linalg.norm(trial_vectors[:, nonzero], axis=0)
            <= _TOLERANCE * eigenvalues[nonzero] + 1e-13 * eigenvalues[0]
        ).all():
            return eigenvalues[nonzero], basis[:, nonzero], trace
    raise ArithmeticError(
        f"the factors did not settle in {_MAX_ITERATIONS} passes; use a larger block"
    )


def _gram_product(
    vectors_df: DataFrame, hours: np.ndarray, block: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the Gram matrix times ``block``, and the matrix's trace. Spark sums the partial results element-wise."""

    def compute_partial_product(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(block.size + 1)
        for _, returns in _iter_centred_returns(batches, hours):
            cells += np.append(returns.T @ (returns @ block), np.square(returns).sum())
        yield pa.record_batch({"cell": np.arange(len(cells)), "value": cells})

    totals = (
        vectors_df.mapInArrow(compute_partial_product, "cell bigint, value double")
        .groupBy("cell")
        .sum("value")
        .toArrow()
    )
    cells = totals.sort_by("cell")[1].to_numpy()
    return cells[:-1].reshape(block.shape), cells[-1]


def _iter_centred_returns(
    batches: Iterator[pa.RecordBatch], hours: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in split_batches(batches, _MAX_DENSE_CELLS // max(1, len(hours))):
        returns = dense_returns(batch, hours, absent=0.0)
        yield batch, returns - returns.mean(axis=1, keepdims=True)
