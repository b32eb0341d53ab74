"""Decode Avro binary payloads into Arrow columns.

Spark's ``from_avro`` requires an external package, takes one writer schema per call and does not validate UTF-8. This
decoder replaces it inside an Arrow UDF. Decoding is vectorized: each field is read across the whole batch at once.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Maps each primitive reader type to the writer types it accepts under Avro schema resolution.
COMPATIBLE_WRITER_TYPES = {
    "null": ("null",),
    "boolean": ("boolean",),
    "int": ("int",),
    "long": ("int", "long"),
    "float": ("int", "long", "float"),
    "double": ("int", "long", "float", "double"),
    "bytes": ("bytes", "string"),
    "string": ("bytes", "string"),
}

_FIXED_BYTE_WIDTHS = {"null": 0, "boolean": 1, "float": 4, "double": 8}
_MAX_VARINT_BYTES = 10
_MAX_NESTING_DEPTH = 200


def decode_bodies(
    bodies: pa.Array,
    schema_ids: np.ndarray,
    writer_schemas: Mapping[int, dict],
    reader_fields: Mapping[str, str],
) -> pa.StructArray:
    """Decode ``reader_fields`` by name from Avro bodies that may have different writer schemas.

    A row is null if its schema id is not in ``writer_schemas``, or its body is truncated or contains invalid UTF-8.
    A row that exceeds the maximum nesting depth has null in every field. Trailing bytes are ignored.
    """
    reader = _BatchReader(bodies)
    has_schema = np.isin(schema_ids, list(writer_schemas))
    reader.intact &= has_schema
    initial_values = {
        "string": np.column_stack([reader.position, reader.position]),
        "double": np.zeros(len(bodies), np.float64),
        "long": np.zeros(len(bodies), np.int64),
    }
    values = {
        name: initial_values[avro_type].copy()
        for name, avro_type in reader_fields.items()
    }
    for schema_id in np.unique(schema_ids[has_schema]):
        rows = np.flatnonzero(schema_ids == schema_id)
        for field in writer_schemas[schema_id]["fields"]:
            if field["name"] in reader_fields:
                reader.read(
                    rows,
                    field["type"],
                    reader_fields[field["name"]],
                    values[field["name"]],
                )
            else:
                reader.skip(rows, field["type"])
    arrays = [
        (reader.texts if avro_type == "string" else pa.array)(values[name])
        for name, avro_type in reader_fields.items()
    ]
    arrays = [pc.if_else(reader.too_deep, None, array) for array in arrays]
    return pa.StructArray.from_arrays(
        arrays, list(reader_fields), mask=pa.array(~reader.intact & ~reader.too_deep)
    )


class _BatchReader:
    """Vectorized Avro reader with one cursor per body. Reads advance the given rows together and flag invalid ones."""

    def __init__(self, bodies: pa.Array) -> None:
        bodies = bodies.cast(pa.large_binary()).fill_null(b"")
        _, offsets_buffer, data_buffer = bodies.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(bodies) + 1, bodies.offset * 8
        )
        self.data = np.append(
            np.frombuffer(data_buffer, np.uint8), np.zeros(8, np.uint8)
        )
        self.non_ascii_before = np.cumsum(
            np.append(False, self.data > 0x7F), dtype=np.uint32
        )
        self.position = offsets[:-1].copy()
        self.end = offsets[1:]
        self.intact = np.ones(len(bodies), bool)
        self.too_deep = np.zeros(len(bodies), bool)

    def read(
        self, rows: np.ndarray, writer_schema: dict, reader_type: str, out: np.ndarray
    ) -> None:
        """Decode one value per row into ``out`` as ``reader_type``. Strings are stored as (start, stop) offsets."""
        writer_type = writer_schema["type"]
        if writer_type == "union":
            for branch_rows, branch in self._branches(rows, writer_schema):
                self.read(branch_rows, branch, reader_type, out)
        elif writer_type not in COMPATIBLE_WRITER_TYPES[reader_type]:
            self.intact[rows] = False
        elif reader_type == "string":
            out[rows] = np.column_stack(self._text(rows))
        elif writer_type in _FIXED_BYTE_WIDTHS:
            start = self._advance(rows, _FIXED_BYTE_WIDTHS[writer_type])
            out[rows] = self.data[
                start[:, None] + np.arange(_FIXED_BYTE_WIDTHS[writer_type])
            ].view(f"<f{_FIXED_BYTE_WIDTHS[writer_type]}")[:, 0]
        else:
            out[rows] = self._long(rows)

    def skip(self, rows: np.ndarray, writer_schema: dict, depth: int = 0) -> None:
        """Skip one value of any type per row, validating that it is complete."""
        writer_type = writer_schema["type"]
        rows = rows[self.intact[rows]]
        if not len(rows) or depth > _MAX_NESTING_DEPTH:
            self.intact[rows], self.too_deep[rows] = False, True
        elif writer_type in _FIXED_BYTE_WIDTHS or writer_type == "fixed":
            self._advance(
                rows,
                (
                    writer_schema["size"]
                    if writer_type == "fixed"
                    else _FIXED_BYTE_WIDTHS[writer_type]
                ),
            )
        elif writer_type in ("int", "long"):
            self._long(rows)
        elif writer_type == "enum":
            self._choice(rows, len(writer_schema["symbols"]))
        elif writer_type == "bytes":
            self._advance(rows, self._long(rows))
        elif writer_type == "string":
            self._text(rows)
        elif writer_type == "union":
            for branch_rows, branch in self._branches(rows, writer_schema):
                self.skip(branch_rows, branch, depth + 1)
        elif writer_type == "record":
            for field in writer_schema["fields"]:
                self.skip(rows, field["type"], depth + 1)
        else:
            item_schemas = (
                [writer_schema["items"]]
                if writer_type == "array"
                else [{"type": "string"}, writer_schema["values"]]
            )
            self._skip_blocks(rows, item_schemas, depth + 1)

    def texts(self, spans: np.ndarray) -> pa.Array:
        """Build a string array from one (start, stop) span per row. Invalid rows get an empty string."""
        spans[~self.intact, 1] = spans[~self.intact, 0]
        buffers = [
            None,
            pa.py_buffer(np.append(0, spans.ravel())),
            pa.py_buffer(self.data),
        ]
        with_gaps = pa.Array.from_buffers(pa.large_binary(), spans.size, buffers)
        return with_gaps.take(np.arange(1, len(with_gaps), 2)).cast(pa.string())

    def _skip_blocks(
        self, rows: np.ndarray, item_schemas: list[dict], depth: int
    ) -> None:
        remaining = np.zeros(len(rows), np.int64)
        while len(rows):
            remaining[remaining == 0] = self._long(rows[remaining == 0])
            # A negative item count is followed by the block size in bytes.
            self._long(rows[remaining < 0])
            is_active = (remaining != 0) & self.intact[rows]
            rows = rows[is_active]
            remaining = np.abs(remaining[is_active])
            start = self.position[rows]
            for schema in item_schemas:
                self.skip(rows, schema, depth)
            # Skip a block of zero-byte items in one step, regardless of its declared count.
            remaining = np.where(self.position[rows] == start, 0, remaining - 1)

    def _advance(self, rows: np.ndarray, num_bytes: np.ndarray | int) -> np.ndarray:
        start = self.position[rows]
        in_bounds = (num_bytes >= 0) & (num_bytes <= self.end[rows] - start)
        self.intact[rows[~in_bounds]] = False
        self.position[rows] = start + num_bytes * in_bounds
        return start

    def _long(self, rows: np.ndarray) -> np.ndarray:
        zigzag = np.zeros(len(rows), np.uint64)
        pending = np.arange(len(rows))
        for index in range(_MAX_VARINT_BYTES):
            if not len(pending):
                break
            byte = self.data[self._advance(rows[pending], 1)]
            zigzag[pending] |= (byte & 0x7F).astype(np.uint64) << np.uint64(7 * index)
            pending = pending[byte > 0x7F]
        self.intact[rows[pending]] = False
        return (zigzag >> np.uint64(1)).view(np.int64) ^ -(zigzag & np.uint64(1)).view(
            np.int64
        )

    def _choice(self, rows: np.ndarray, num_options: int) -> np.ndarray:
        indices = self._long(rows)
        self.intact[rows[(indices < 0) | (indices >= num_options)]] = False
        return indices

    def _branches(
        self, rows: np.ndarray, union_schema: dict
    ) -> list[tuple[np.ndarray, dict]]:
        branch_indices = self._choice(rows, len(union_schema["branches"]))
        return [
            (rows[branch_indices == index], branch)
            for index, branch in enumerate(union_schema["branches"])
        ]

    def _text(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        start = self._advance(rows, self._long(rows))
        stop = self.position[rows]
        for index in np.flatnonzero(
            self.non_ascii_before[stop] > self.non_ascii_before[start]
        ):
            try:
                str(self.data[start[index] : stop[index]], "utf-8")
            except UnicodeDecodeError:
                self.intact[rows[index]] = False
        return start, stop
