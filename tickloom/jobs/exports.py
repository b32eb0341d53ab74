"""Export stored tables as framed topic records so that topic consumers can replay them."""

from pyspark.sql import DataFrame

from tickloom.operators.cleaning import deduplicate_records, filter_valid_records
from tickloom.operators.spikes import with_previous_record_avg, filter_spikes
from tickloom.operators.windows import MEASURES
from tickloom.operators.wire import Framing, record_value, encode_trades_as_topic
from tickloom.schemas import AGGREGATES_TOPIC, ALERTS_TOPIC
from tickloom.settings import DEFAULT_SCHEMA_IDS, THRESHOLD_PCT
from tickloom.sources.store import Table


def export_trades(
    trades: DataFrame,
    location: str,
    partitions: int = 8,
    framing: Framing = DEFAULT_SCHEMA_IDS,
) -> Table:
    """Write keyed trade records to one directory per topic partition, with files in offset order."""
    return Table(trades.sparkSession, location, ["partition_id"]).replace(
        encode_trades_as_topic(trades, partitions, framing)
    )


def export_outputs(
    archive: DataFrame,
    location: str,
    threshold_pct: float = THRESHOLD_PCT,
    framing: Framing = DEFAULT_SCHEMA_IDS,
) -> dict[str, Table]:
    """Write the archived aggregates and the alerts derived from them as unkeyed records, one table per topic."""
    records = filter_valid_records(archive)
    aggregates = deduplicate_records(records, *MEASURES)
    alerts = filter_spikes(
        with_previous_record_avg(
            deduplicate_records(records, "window_start", "avg_price")
        ),
        threshold_pct,
    )
    return {
        topic: Table(archive.sparkSession, f"{location}/{topic}").replace(
            df.select("record_id", record_value(topic, framing))
        )
        for topic, df in ((AGGREGATES_TOPIC, aggregates), (ALERTS_TOPIC, alerts))
    }
