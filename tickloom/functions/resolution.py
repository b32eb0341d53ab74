"""Re-encode a valid Avro value from its writer schema to a target schema using Avro schema resolution."""

import io
import struct
from collections.abc import Iterator
from typing import Any

from tickloom.functions.avro import COMPATIBLE_WRITER_TYPES

_FIXED_FORMATS = {"boolean": "?", "float": "<f", "double": "<d"}


class SchemaResolutionError(ValueError):
    """Raised when a value cannot be resolved to the target schema."""


def resolve_to_schema(body: bytes, writer_schema: dict, target_schema: dict) -> bytes:
    """Re-encode a value in the target schema, with minimal varints, single-block arrays and no trailing bytes."""
    return _resolve_value(io.BytesIO(body), writer_schema, target_schema)


def encode_default(schema: dict, value: Any) -> bytes:
    """Encode a field's default value as Avro binary. Union defaults use the first branch."""
    match avro_type := schema["type"]:
        case "null":
            return b""
        case "int" | "long" | "enum":
            return encode_varint(
                schema["symbols"].index(value) if avro_type == "enum" else value
            )
        case "string" | "bytes" | "fixed":
            data = value.encode("utf-8" if avro_type == "string" else "latin-1")
            return data if avro_type == "fixed" else _length_prefixed(data)
        case "union":
            return encode_varint(0) + encode_default(schema["branches"][0], value)
        case "array":
            return _encode_block(
                [encode_default(schema["items"], item) for item in value]
            )
        case "map":
            return _encode_block(
                [
                    _length_prefixed(key.encode())
                    + encode_default(schema["values"], value[key])
                    for key in value
                ]
            )
        case "record":
            field_values = (
                (field["type"], value.get(field["name"], field.get("default")))
                for field in schema["fields"]
            )
            return b"".join(encode_default(*field) for field in field_values)
    return struct.pack(_FIXED_FORMATS[avro_type], value)


def encode_varint(value: int) -> bytes:
    zigzag = value << 1 ^ value >> 63
    shifts = range(0, max(zigzag.bit_length(), 1), 7)
    return bytes(
        zigzag >> shift & 0x7F | 0x80 * (shift < shifts[-1]) for shift in shifts
    )


def _resolve_value(body: io.BytesIO, writer_schema: dict, target_schema: dict) -> bytes:
    writer_type = writer_schema["type"]
    if writer_type == "union":
        return _resolve_value(
            body, writer_schema["branches"][_read_long(body)], target_schema
        )
    if target_schema["type"] == "union":
        matches = [
            (index, branch)
            for index, branch in enumerate(target_schema["branches"])
            if _schemas_match(writer_schema, branch)
        ]
        if matches:
            index, branch = min(
                matches, key=lambda candidate: candidate[1]["type"] != writer_type
            )
            return encode_varint(index) + _resolve_value(body, writer_schema, branch)
    if not _schemas_match(writer_schema, target_schema):
        raise SchemaResolutionError(f"a {writer_type} is no {target_schema['type']}")
    match writer_type:
        case "null" | "fixed":
            return body.read(writer_schema.get("size", 0))
        case "int" | "long":
            return encode_default(target_schema, _read_long(body))
        case "string" | "bytes":
            return _length_prefixed(body.read(_read_long(body)))
        case "enum":
            symbol = writer_schema["symbols"][_read_long(body)]
            return encode_default(
                target_schema,
                (
                    symbol
                    if symbol in target_schema["symbols"]
                    else _get_default(target_schema)
                ),
            )
        case "array":
            return _encode_block(
                [
                    _resolve_value(body, writer_schema["items"], target_schema["items"])
                    for _ in _iter_block_items(body)
                ]
            )
        case "map":
            keys = (
                _length_prefixed(body.read(_read_long(body)))
                for _ in _iter_block_items(body)
            )
            return _encode_block(
                [
                    key
                    + _resolve_value(
                        body, writer_schema["values"], target_schema["values"]
                    )
                    for key in keys
                ]
            )
        case "record":
            return _resolve_record(body, writer_schema, target_schema)
    data = body.read(struct.calcsize(_FIXED_FORMATS[writer_type]))
    return (
        data
        if writer_type == target_schema["type"]
        else encode_default(
            target_schema, *struct.unpack(_FIXED_FORMATS[writer_type], data)
        )
    )


def _resolve_record(
    body: io.BytesIO, writer_schema: dict, target_schema: dict
) -> bytes:
    target_fields = {field["name"]: field for field in target_schema["fields"]}
    resolved = {
        writer_field["name"]: _resolve_value(
            body,
            writer_field["type"],
            target_fields.get(writer_field["name"], writer_field)["type"],
        )
        for writer_field in writer_schema["fields"]
    }
    return b"".join(
        (
            resolved[name]
            if name in resolved
            else encode_default(field["type"], _get_default(field))
        )
        for name, field in target_fields.items()
    )


def _schemas_match(writer_schema: dict, target_schema: dict) -> bool:
    target_names = [
        target_schema.get("name"),
        *(alias.rpartition(".")[2] for alias in target_schema.get("aliases", ())),
    ]
    name_and_size_match = writer_schema.get(
        "name"
    ) in target_names and writer_schema.get("size") == target_schema.get("size")
    return name_and_size_match and writer_schema["type"] in COMPATIBLE_WRITER_TYPES.get(
        target_schema["type"], [target_schema["type"]]
    )


def _get_default(declaration: dict) -> Any:
    if "default" not in declaration:
        raise SchemaResolutionError(f"{declaration['name']} has no default")
    return declaration["default"]


def _read_long(body: io.BytesIO) -> int:
    zigzag = shift = 0
    while (byte := body.read(1)[0]) > 0x7F:
        zigzag = zigzag | (byte & 0x7F) << shift
        shift = shift + 7
    zigzag = (zigzag | byte << shift) % 2**64
    return zigzag >> 1 ^ -(zigzag & 1)


def _iter_block_items(body: io.BytesIO) -> Iterator[int]:
    while count := _read_long(body):
        if count < 0:
            _read_long(body)
        yield from range(abs(count))


def _length_prefixed(data: bytes) -> bytes:
    return encode_varint(len(data)) + data


def _encode_block(items: list[bytes]) -> bytes:
    return (
        (encode_varint(len(items)) if items else b"")
        + b"".join(items)
        + encode_varint(0)
    )
