"""Wire format for topic records: a zero magic byte, a four-byte big-endian schema id, then an Avro body.

Frame encoding and header parsing use built-in functions. Only body decoding needs an Arrow UDF, because the layout
depends on each record's writer schema.
"""

import sys
from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    concat,
    conv,
    length,
    lit,
    substr,
    substring,
    when,
)

from tickloom.functions.avro import decode_bodies
from tickloom.functions.batches import coalesce_batches
from tickloom.functions.columns import ColumnOrName, as_column

_MAGIC_BYTE = b"\x00"
HEADER_BYTES = 5


def frame_header(schema_id: int) -> bytes:
    return _MAGIC_BYTE + schema_id.to_bytes(4, "big")


def encode_frame(schema_id: int, parts: Iterable[tuple[str, str] | bytes]) -> Column:
    """Encode a frame from literal bytes and (column, Avro type) pairs. Supports ``string``, ``double`` and ``long``."""
    encoders = {"string": _avro_string, "double": _avro_double, "long": _avro_long}

    def encode_field(col_name: str, avro_type: str) -> Column:
        return F.expr(encoders[avro_type](f"CAST(`{col_name}` AS {avro_type})"))

    body = (
        lit(part) if isinstance(part, bytes) else encode_field(*part) for part in parts
    )
    return concat(lit(frame_header(schema_id)), *body)


def header_error(frame: ColumnOrName) -> Column:
    """Return the header error (``missing``, ``short`` or ``bad_magic``), or null if the header is valid."""
    return (
        when(as_column(frame).isNull(), "missing")
        .when(length(frame) < HEADER_BYTES, "short")
        .when(substring(frame, 1, 1) != lit(_MAGIC_BYTE), "bad_magic")
    )


def frame_schema_id(frame: ColumnOrName) -> Column:
    """Return the frame's schema id, or null if its header is invalid."""
    return when(
        header_error(frame).isNull(),
        conv(F.hex(substring(frame, 2, 4)), 16, 10).cast("long"),
    )


def decode_frame(
    frame: ColumnOrName,
    writer_schemas: Mapping[int, dict],
    reader_fields: Mapping[str, str],
) -> Column:
    """Decode ``reader_fields`` into a struct using each frame's writer schema. Return null if decoding fails."""

    @arrow_udf(
        ", ".join(f"`{name}` {avro_type}" for name, avro_type in reader_fields.items())
    )
    def avro_record(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        # A single record with a long array stalls its whole chunk, so fewer, larger chunks are faster.
        for chunk in coalesce_batches(
            pa.record_batch(list(batch), ["body", "writer_id"]) for batch in batches
        ):
            schema_ids = chunk["writer_id"].fill_null(-1).to_numpy()
            yield decode_bodies(
                chunk["body"].combine_chunks(),
                schema_ids,
                writer_schemas,
                reader_fields,
            )

    # Mark the UDF as nondeterministic so Spark does not evaluate it again for a filter on the result.
    return avro_record.asNondeterministic()(
        substr(frame, lit(HEADER_BYTES + 1)), frame_schema_id(frame)
    )


def _avro_string(text: str) -> str:
    """Build SQL to encode a string as length-prefixed UTF-8. A byte length under 64 encodes as one ASCII byte."""
    num_bytes = f"bigint(octet_length({text}))"
    return f"concat(if({num_bytes} < 64, binary(chr({num_bytes} << 1)), {_varint(f'({num_bytes} << 1)', 5)}), binary({text}))"


def _avro_double(number: str) -> str:
    """Build SQL to encode a double as eight little-endian IEEE 754 bytes. NaNs are canonicalized.

    Spark has no function for a double's raw bits, so they are derived with exact arithmetic. The logarithm may
    underestimate the exponent by one, which leaves an extra bit in the significand. The bit pattern for infinity is
    that of the largest finite double plus one.
    """
    magnitude = f"least(abs({number}), {sys.float_info.max!r})"
    exponent = f"greatest(floor(log2({magnitude}) - 1e-9), -1022)"
    significand = f"bigint({magnitude} / pow(2, {exponent}) * {1 << 52}D)"
    finite_bits = f"(({exponent} + 1022) << 52) + least({significand}, ({significand} >> 1) + {1 << 52})"
    non_finite_offset = f"int(abs({number}) > {sys.float_info.max!r}) + if(isnan({number}), {1 << 51}, 0)"
    sign_bit = f"bigint({number} < 0 OR {number} = 0 AND pow({number}, -1) < 0) << 63"
    bits = f"(({finite_bits} + {non_finite_offset}) | ({sign_bit}))"
    # Reversing the hex string also swaps the nibbles of each byte, so swap them first to compensate.
    nibble_mask = 0x0F0F0F0F0F0F0F0F
    return f"unhex(reverse(lpad(hex((({bits} & {nibble_mask}) << 4) | (({bits} >>> 4) & {nibble_mask})), 16, '0')))"


def _avro_long(number: str) -> str:
    """Build SQL to encode a long as a zigzag varint of up to ten bytes. Millisecond timestamps need only six."""
    zigzag = f"(({number} << 1) ^ ({number} >> 63))"
    high_bits = f"({zigzag} >>> 42)"
    return f"concat({_varint(zigzag, 6)}, if({high_bits} = 0, X'', {_varint(high_bits, 4)}))"


def _varint(unsigned: str, max_bytes: int) -> str:
    """Build SQL for the first ``max_bytes`` bytes of a varint: little-endian 7-bit groups with a continuation bit."""
    shifted = [f"({unsigned} >>> {7 * index})" for index in range(max_bytes + 1)]
    byte_exprs = [
        f"({shifted[index]} & 127 | if({shifted[index + 1]} = 0, 0, 128))"
        for index in range(max_bytes)
    ]
    packed = " | ".join(
        f"({byte_expr} << {8 * index})"
        for index, byte_expr in enumerate(reversed(byte_exprs))
    )
    unused_bits = " + ".join(f"if({expr} = 0, 8, 0)" for expr in shifted[1:max_bytes])
    return f"unhex(hex(({packed}) >>> ({unused_bits})))"
