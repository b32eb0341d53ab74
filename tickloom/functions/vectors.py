"""Arrow list columns as NumPy matrices, for the linear algebra that runs inside tasks."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """All values of a list column, one list after the other."""
    return np.asarray(pc.list_flatten(lists))


def list_lengths(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.asarray(pc.list_value_length(lists))


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """The inverse of :func:`listed_values`."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), np.ravel(values)
    )


def dense_returns(
    rows: pa.Table | pa.RecordBatch, hours: np.ndarray, absent: float = np.nan
) -> np.ndarray:
    """Rows of ``hours`` and ``returns`` arrays as a matrix with one column for each of the given sorted hours."""
    matrix = np.full((rows.num_rows, len(hours)), absent)
    row = np.repeat(np.arange(rows.num_rows), list_lengths(rows["hours"]))
    matrix[row, np.searchsorted(hours, flatten_lists(rows["hours"]))] = flatten_lists(
        rows["returns"]
    )
    return matrix
