"""Migrate the trades topic to a single registered schema version so that the others can be retired."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, when

from tickloom.functions.frames import HEADER_BYTES, frame_header
from tickloom.functions.resolution import SchemaResolutionError, resolve_to_schema
from tickloom.jobs.intake import section_column
from tickloom.operators.wire import (
    POSITION_COLUMNS,
    decode_trades,
    is_readable,
    require_positions,
)
from tickloom.schemas import TRADES_TOPIC
from tickloom.sources.registry import Registry, find_incompatible_fields
from tickloom.sources.store import Table


def migrate_trades(
    trade_log: DataFrame, registry: Registry, target_version: int, location: str
) -> Table:
    """Deduplicate records and re-encode them with the target schema version, preserving their positions and keys.

    The accepted partition has the columns of ``trade_log`` plus ``source_schema_id``. Records that are unreadable or
    fail schema resolution are quarantined with their original bytes and a ``reason``. The job is idempotent.
    """
    target_id = _validate_target_schema(registry, target_version)
    schemas = registry.schemas

    def migrate_frame(frame: bytes | None, writer_id: int | None) -> bytes | None:
        if frame is None:
            return None
        try:
            return frame_header(target_id) + resolve_to_schema(
                frame[HEADER_BYTES:], schemas[writer_id], schemas[target_id]
            )
        except SchemaResolutionError:
            return None

    @arrow_udf("binary")
    def migrate_frames_udf(frames: pa.Array, writer_ids: pa.Array) -> pa.Array:
        return pa.array(
            map(migrate_frame, frames.to_pylist(), writer_ids.to_pylist()), pa.binary()
        )

    decoded = decode_trades(require_positions(trade_log).distinct(), registry)
    records = decoded.withColumn(
        "migrated",
        migrate_frames_udf(when(is_readable(), col("record_value")), "schema_id"),
    )
    failed = col("migrated").isNull()
    return Table(trade_log.sparkSession, location, ["section"]).replace(
        records.select(
            *POSITION_COLUMNS,
            col("schema_id").alias("source_schema_id"),
            "record_key",
            coalesce("migrated", "record_value").alias("record_value"),
            "arrived_at",
            when(~is_readable(), col("frame_status"))
            .when(failed, "unresolvable")
            .alias("reason"),
            section_column(~failed),
        )
    )


def _validate_target_schema(registry: Registry, target_version: int) -> int:
    """Check that the version is registered and backward compatible with the previous one, and return its schema id."""
    versions = registry.versions(f"{TRADES_TOPIC}-value")
    record_schemas = registry.records()
    if versions.get(target_version) not in record_schemas:
        raise ValueError(f"no trade record is registered as version {target_version}")
    previous_version = max(
        (version for version in versions if version < target_version),
        default=target_version,
    )
    incompatible_fields = find_incompatible_fields(
        record_schemas[versions[target_version]],
        record_schemas.get(versions[previous_version], {"fields": []}),
    )
    if incompatible_fields:
        raise ValueError(
            f"version {target_version} cannot read version {previous_version}, because of {', '.join(incompatible_fields)}"
        )
    return versions[target_version]
