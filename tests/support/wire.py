"""Encode and decode Avro frames one value at a time, as a reference for the library's columnar codec."""

import io
import json
import struct
from collections.abc import Mapping

from tests.support.tables import read_table_rows
from tickloom.schemas import TOPIC_FIELDS


def record_schema(
    name: str = "Trade",
    defaults: Mapping[str, object] | None = None,
    **field_types: object,
) -> str:
    default_attrs = {
        field: {"default": value} for field, value in (defaults or {}).items()
    }
    fields = [
        {"name": field, "type": avro_type, **default_attrs.get(field, {})}
        for field, avro_type in field_types.items()
    ]
    return json.dumps({"type": "record", "name": name, "fields": fields})


def topic_schema(topic: str) -> str:
    return record_schema(
        **{field: avro_type for field, avro_type, _ in TOPIC_FIELDS[topic]}
    )


def varint(number: int) -> bytes:
    zigzag = 2 * number if number >= 0 else -2 * number - 1
    encoded = bytearray()
    while zigzag >= 128:
        zigzag, low_bits = divmod(zigzag, 128)
        encoded.append(low_bits + 128)
    return bytes([*encoded, zigzag])


def make_frame(schema_id: int, *values: str | float | int | bytes) -> bytes:
    """Build a frame, encoding str, float and int as Avro string, double and long. Bytes are written unchanged."""
    encoders = {
        str: lambda text: varint(len(text.encode())) + text.encode(),
        float: struct.Struct("<d").pack,
        int: varint,
        bytes: bytes,
    }
    return struct.pack(">xI", schema_id) + b"".join(
        encoders[type(value)](value) for value in values
    )


class FrameReader:
    """Decode frames using the schemas in a data directory's `wire_schemas` table."""

    def __init__(self, data_dir: str) -> None:
        rows = read_table_rows(data_dir, "wire_schemas")
        self.schemas = {row.schema_id: json.loads(row.schema_text) for row in rows}
        self.subjects = {row.schema_id: row.subject for row in rows}

    def read(
        self, frame: bytes | None, topic: str = "trades"
    ) -> tuple[str, int, tuple | None]:
        """Return the decode status, schema ID (-1 if unavailable) and topic field values (None on failure)."""
        if frame is None or len(frame) < 5 or frame[0]:
            return (
                (
                    "missing"
                    if frame is None
                    else "short" if len(frame) < 5 else "bad_magic"
                ),
                -1,
                None,
            )
        schema_id = int.from_bytes(frame[1:5])
        if schema_id not in self.schemas:
            return "unknown_schema", schema_id, None
        field_types = {
            field["name"]: field["type"]
            for field in self.schemas[schema_id].get("fields", [])
        }
        required_fields = [field for field, _, _ in TOPIC_FIELDS[topic]]
        if (
            not set(required_fields) <= set(field_types)
            or topic != "trades"
            and self.subjects[schema_id] != f"{topic}-value"
        ):
            return "incompatible", schema_id, None
        body = io.BytesIO(frame[5:])
        try:
            fields = {
                name: _read_value(body, avro_type)
                for name, avro_type in field_types.items()
            }
        except (ValueError, KeyError):
            return "bad_body", schema_id, None
        return "ok", schema_id, tuple(fields[name] for name in required_fields)


def _read_bytes(body: io.BytesIO, size: int) -> bytes:
    if not 0 <= size <= len(body.getvalue()) - body.tell():
        raise ValueError("the body ends too early")
    return body.read(size)


def _read_value(body: io.BytesIO, avro_type: str | list | dict) -> object:
    match avro_type:
        case "null":
            return None
        case "double":
            return struct.unpack("<d", _read_bytes(body, 8))[0]
        case "string":
            return _read_bytes(body, _read_value(body, "long")).decode()
        case "long":
            encoded = list(_read_bytes(body, 1))
            while encoded[-1] >= 128:
                encoded += _read_bytes(body, 1)
            value, is_negative = divmod(
                sum(byte % 128 * 128**i for i, byte in enumerate(encoded)), 2
            )
            return -value - 1 if is_negative else value
        case list():
            return _read_value(
                body, dict(enumerate(avro_type))[_read_value(body, "long")]
            )
        case {"type": "array", "items": item_type}:
            return [
                _read_value(body, item_type)
                for count in iter(lambda: _read_value(body, "long"), 0)
                for _ in range(count)
            ]
    raise NotImplementedError(avro_type)
