"""A table-backed Avro schema registry, used in place of a schema registry service."""

import json
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

from tickloom.functions.avro import COMPATIBLE_WRITER_TYPES

_MAX_SCHEMAS = 10_000


@dataclass(frozen=True)
class Registry:
    """Parsed schemas, subjects and versions keyed by schema ID. Serialized to the decoding tasks as configuration."""

    schemas: Mapping[int, dict]
    subjects: Mapping[int, str]
    version_numbers: Mapping[int, int]

    @classmethod
    def load(cls, wire_schemas: DataFrame) -> "Registry":
        """Collect and parse the registered schemas. Raise ``ValueError`` if there are more than ``_MAX_SCHEMAS``."""
        rows = wire_schemas.select(
            "schema_id", "subject", "version_no", "schema_text"
        ).take(_MAX_SCHEMAS + 1)
        if len(rows) > _MAX_SCHEMAS:
            raise ValueError(
                f"more than {_MAX_SCHEMAS} registered schemas; pass only the subjects in use"
            )
        return cls(
            {row.schema_id: parse_schema(row.schema_text) for row in rows},
            {row.schema_id: row.subject for row in rows},
            {row.schema_id: row.version_no for row in rows},
        )

    def versions(self, subject: str) -> dict[int, int]:
        """Map each version of a subject to its schema ID, using the lowest ID if there are several."""
        ids = sorted(
            (schema_id for schema_id, name in self.subjects.items() if name == subject),
            reverse=True,
        )
        return {self.version_numbers[schema_id]: schema_id for schema_id in ids}

    def first_version(self, subject: str) -> int:
        """Return the ID of a subject's oldest schema. Producers use it because all later versions can read its data."""
        if not (versions := self.versions(subject)):
            raise ValueError(f"no schema is registered under {subject}")
        return versions[min(versions)]

    def records(self, subject: str | None = None) -> dict[int, dict]:
        """Return the record schemas by ID, optionally filtered by subject."""
        return {
            schema_id: schema
            for schema_id, schema in self.schemas.items()
            if schema["type"] == "record"
            and subject in (None, self.subjects[schema_id])
        }

    def writers_of(
        self, required_fields: Mapping[str, str], subject: str | None = None
    ) -> dict[int, dict]:
        """Return the record schemas that contain every required field with a compatible writer type."""

        def has_compatible_field(schema: dict, name: str, avro_type: str) -> bool:
            writer_types = (
                field["type"] for field in schema["fields"] if field["name"] == name
            )
            return any(
                branch["type"] in COMPATIBLE_WRITER_TYPES[avro_type]
                for w in writer_types
                for branch in _options(w)
            )

        return {
            schema_id: schema
            for schema_id, schema in self.records(subject).items()
            if all(
                has_compatible_field(schema, name, avro_type)
                for name, avro_type in required_fields.items()
            )
        }


def parse_schema(schema_text: str) -> dict:
    """Parse an Avro schema into nested dicts, each with a string ``type``, and resolve named type references.

    A malformed schema gets the type ``invalid``, so only the records that use it fail to decode.
    """
    try:
        return _expand_schema_node(json.loads(schema_text), {}, "")
    except (ValueError, KeyError, TypeError):
        return {"type": "invalid"}


def _expand_schema_node(
    node: Any, named_types: dict[str, dict], namespace: str
) -> dict:
    if isinstance(node, list):
        return {
            "type": "union",
            "branches": [
                _expand_schema_node(branch, named_types, namespace) for branch in node
            ],
        }
    if isinstance(node, str):
        return (
            {"type": node}
            if node in COMPATIBLE_WRITER_TYPES
            else named_types[node if "." in node else f"{namespace}.{node}"]
        )
    avro_type = node["type"]
    if avro_type in ("array", "map"):
        element_key = "items" if avro_type == "array" else "values"
        return {
            "type": avro_type,
            element_key: _expand_schema_node(node[element_key], named_types, namespace),
        }
    if avro_type not in ("record", "enum", "fixed"):
        return _expand_schema_node(avro_type, named_types, namespace)
    qualifier, _, name = node["name"].rpartition(".")
    namespace = qualifier or node.get("namespace", namespace)
    expanded = named_types[f"{namespace}.{name}"] = {**node, "name": name}
    if avro_type == "record":
        expanded["fields"] = [
            {
                **field,
                "type": _expand_schema_node(field["type"], named_types, namespace),
            }
            for field in node["fields"]
        ]
    return expanded


def _options(schema: dict) -> list[dict]:
    return schema["branches"] if schema["type"] == "union" else [schema]


def find_incompatible_fields(
    reader: dict, writer: dict, visited: frozenset = frozenset()
) -> list[str]:
    """Return the names of the reader schema's fields that are incompatible with the writer schema.

    ``visited`` holds the (reader, writer) pairs already being checked, to avoid infinite recursion on recursive types.
    """
    visited |= {(id(reader), id(writer))}
    writer_types = {field["name"]: field["type"] for field in writer["fields"]}

    def is_resolvable(field: dict) -> bool:
        if field["name"] not in writer_types:
            return "default" in field
        return _is_compatible(field["type"], writer_types[field["name"]], visited)

    return [field["name"] for field in reader["fields"] if not is_resolvable(field)]


def _is_compatible(reader: dict, writer: dict, visited: frozenset) -> bool:
    reader_type = reader["type"]
    if "union" in (reader_type, writer["type"]):
        return all(
            any(_is_compatible(r, w, visited) for r in _options(reader))
            for w in _options(writer)
        )
    if reader_type in COMPATIBLE_WRITER_TYPES:
        return writer["type"] in COMPATIBLE_WRITER_TYPES[reader_type]
    if reader_type != writer["type"]:
        return False
    if reader_type in ("array", "map"):
        element_key = "items" if reader_type == "array" else "values"
        return _is_compatible(reader[element_key], writer[element_key], visited)
    if writer["name"] not in [
        name.rpartition(".")[2] for name in (reader["name"], *reader.get("aliases", ()))
    ]:
        return False
    if reader_type == "fixed":
        return reader["size"] == writer["size"]
    if reader_type == "enum":
        return "default" in reader or set(writer["symbols"]) <= set(reader["symbols"])
    return (id(reader), id(writer)) in visited or not find_incompatible_fields(
        reader, writer, visited
    )
