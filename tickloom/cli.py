"""Command-line interface: ``python -m tickloom COMMAND --help``."""

import argparse
import os
from collections.abc import Callable, Sequence
from dataclasses import astuple, dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs import (
    aggregates,
    exports,
    intake,
    migration,
    replay,
    reports,
    summaries,
)
from tickloom.operators.wire import Framing
from tickloom.plans.catalog import discover_queries
from tickloom.schemas import INPUT_TABLES, TRADES_TOPIC
from tickloom.session import build_session
from tickloom.settings import (
    DEFAULT_SCHEMA_IDS,
    THRESHOLD_PCT,
    WINDOW_SECONDS,
    SchemaIds,
    SpikeSettings,
)
from tickloom.sources.registry import Registry
from tickloom.sources.store import Table
from tickloom.sources.streams import FolderSource, KafkaTopic, Source, TextCapture
from tickloom.streaming import (
    alerts,
    dedup,
    feed,
    landing,
    reaction,
    silence,
    ticker,
    wall_clock,
    windows,
)
from tickloom.streaming.job import Locations, StreamJob, run_live

_KAFKA_PREFIX = "kafka://"
_TEXT_PREFIX = "text:"
_SPIKE_OPTIONS = ("window_seconds", "threshold_pct")
_STREAM_OPTIONS = (
    "output",
    "checkpoint",
    "mode",
    "batch_limit",
    "disorder_ms",
    "kafka_option",
)
_FRAMING_OPTIONS = ("registry", "schema_ids")

_COMMANDS: dict[Callable, Sequence[str]] = {}


@dataclass(frozen=True)
class Call:
    """Parsed options for a command, with accessors for the settings and resources they refer to."""

    options: argparse.Namespace

    @property
    def spark(self) -> SparkSession:
        return SparkSession.getActiveSession() or build_session()

    @property
    def settings(self) -> SpikeSettings:
        return SpikeSettings(self.options.window_seconds, self.options.threshold_pct)

    @property
    def framing(self) -> Framing:
        if self.options.registry:
            return Registry.load(self.table("wire_schemas", "registry"))
        return SchemaIds(*self.options.schema_ids)

    @property
    def kafka_options(self) -> dict[str, str]:
        return dict(
            option.split("=", 1)
            for option in vars(self.options).get("kafka_option") or ()
        )

    @property
    def kafka_target(self) -> KafkaTopic | None:
        servers = self.options.publish_to
        return (
            KafkaTopic(servers, TRADES_TOPIC, options=self.kafka_options)
            if servers
            else None
        )

    @property
    def locations(self) -> Locations:
        return Locations(self.options.output, self.options.checkpoint)

    def registry(self) -> Registry:
        return Registry.load(self.table("wire_schemas"))

    def table(self, table_name: str, option_name: str | None = None) -> DataFrame:
        return self.source(table_name, option_name).snapshot(self.spark)

    def source(self, table_name: str, option_name: str | None = None) -> Source:
        """Build the source for a standard table from the location in ``option_name`` (default: ``table_name``)."""
        args = vars(self.options)
        location = args[option_name or table_name]
        read_options = {
            key: args[key]
            for key in ("batch_limit", "disorder_ms")
            if args.get(key) is not None
        }
        if location.startswith(_KAFKA_PREFIX):
            servers, _, topic = location.removeprefix(_KAFKA_PREFIX).partition("/")
            return KafkaTopic(
                servers or _default_servers(),
                topic,
                table_name,
                options=self.kafka_options,
                **read_options,
            )
        if location.startswith(_TEXT_PREFIX):
            return TextCapture(location.removeprefix(_TEXT_PREFIX), **read_options)
        return FolderSource(location, INPUT_TABLES[table_name], **read_options)


def _default_servers() -> str:
    return os.environ.get("KAFKA_BOOTSTRAP_SERVERS", "localhost:9092")


def command(*option_names: str) -> Callable[[Callable], Callable]:
    """Register a subcommand with the given options. Its handler may return the table it wrote or a stream to run."""

    def register(handler: Callable) -> Callable:
        _COMMANDS[handler] = option_names
        return handler

    return register


@command()
def queries(call: Call) -> None:
    """List the built-in queries and their descriptions."""
    for name, query_fn in discover_queries().items():
        print(f"{name:27}{query_fn.__doc__}")


@command("name", "data_dir", "save_to")
def query(call: Call) -> Table | None:
    """Run a built-in query on a directory of standard tables, and show or save the result."""
    result = discover_queries()[call.options.name](call.spark, call.options.data_dir)
    return (
        Table(call.spark, call.options.save_to).replace(result)
        if call.options.save_to
        else result.show(truncate=40)
    )


@command("output")
def describe_table(call: Call) -> Table:
    """List the current and unused data directories of a batch job's table."""
    table = Table(call.spark, call.options.output)
    for label, folders in (
        ("current", table.folders),
        ("unused", table.unused_folders),
    ):
        for folder in folders:
            print(label, folder)
    return table


@command("feed_messages", "output")
def ingest_feed(call: Call) -> Table:
    """Load captured messages into the trades table."""
    return intake.ingest_feed(call.table("feed_messages"), call.options.output)


@command("trade_log", "wire_schemas", "output")
def land_trades(call: Call) -> Table:
    """Merge a batch from the trades topic into its landing table."""
    return intake.land_trades(
        call.table("trade_log"), call.registry(), call.options.output
    )


@command("trades", "output")
def filter_ticks(call: Call) -> Table:
    """Separate bad ticks from clean trades."""
    return intake.filter_bad_ticks(call.table("trades"), call.options.output)


@command("feed_messages", "output", *_SPIKE_OPTIONS)
def replay_feed(call: Call) -> Table:
    """Replay captured messages to build trades, aggregates, alerts and the daily report."""
    return replay.replay_feed(
        call.table("feed_messages"), call.options.output, call.settings
    )


@command("trades", "output", *_SPIKE_OPTIONS)
def build_alerts(call: Call) -> Table:
    """Build the aggregates and alerts tables from stored trades."""
    return aggregates.build_alerts(
        call.table("trades"), call.options.output, call.settings
    )


@command("output", "day", "threshold_pct")
def backfill_alerts(call: Call) -> Table:
    """Recompute one day of stored alerts with a new threshold."""
    return aggregates.backfill_alerts(
        call.spark, call.options.output, call.options.day, call.options.threshold_pct
    )


@command("trades", "load_id", "output", "window_seconds")
def merge_load(call: Call) -> Table:
    """Merge a batch of trades into stored event-time windows."""
    options = call.options
    return aggregates.merge_load(
        call.table("trades"), options.load_id, options.output, options.window_seconds
    )


@command("trades", "load_id", "output")
def sketch_load(call: Call) -> None:
    """Merge a batch of trades into the daily price and distinct-count sketches."""
    trades = call.table("trades")
    options = call.options
    summaries.add_price_sketches(trades, options.load_id, f"{options.output}/prices")
    summaries.add_distinct_sketches(
        trades, options.load_id, f"{options.output}/distinct"
    )


@command("window_archive", "output", "cutoff")
def compact_archive(call: Call) -> Table:
    """Write a copy of the archive, rolled up to hourly windows before the cutoff."""
    return aggregates.compact_archive(
        call.table("window_archive"), call.options.output, call.options.cutoff
    )


@command("window_archive", "output")
def daily_report(call: Call) -> Table:
    """Write the daily report as CSV and print the top movers."""
    return reports.write_daily_report(call.table("window_archive"), call.options.output)


@command("window_archive", "output")
def refresh_report(call: Call) -> Table:
    """Refresh a stored report by recomputing the days that have new records."""
    return reports.refresh_daily_report(
        call.table("window_archive"), call.options.output
    )


@command("trade_log", "wire_schemas", "output", "version_no")
def migrate_trades(call: Call) -> Table:
    """Migrate the trades topic to a single registered schema version."""
    options = call.options
    return migration.migrate_trades(
        call.table("trade_log"), call.registry(), options.version_no, options.output
    )


@command("trades", "output", "partitions", *_FRAMING_OPTIONS)
def export_trades(call: Call) -> Table:
    """Republish stored trades as a topic of framed Avro records."""
    return exports.export_trades(
        call.table("trades"), call.options.output, call.options.partitions, call.framing
    )


@command("window_archive", "output", "threshold_pct", *_FRAMING_OPTIONS)
def export_outputs(call: Call) -> None:
    """Republish archived aggregates and their alerts as topics of framed Avro records."""
    exports.export_outputs(
        call.table("window_archive"),
        call.options.output,
        call.options.threshold_pct,
        call.framing,
    )


@command(
    "feed_messages",
    *_STREAM_OPTIONS,
    *_FRAMING_OPTIONS,
    "basket",
    "partitions",
    "publish_to",
)
def publish_feed(call: Call) -> StreamJob:
    """Stream raw messages into framed trade records."""
    source = call.source("feed_messages")
    num_partitions = call.options.partitions
    basket = call.table("instruments", "basket") if call.options.basket else None
    return feed.publish_job(
        call.spark,
        source,
        call.locations,
        call.framing,
        call.kafka_target,
        basket,
        num_partitions,
    )


@command(
    "trade_log",
    "wire_schemas",
    *_STREAM_OPTIONS,
    *_SPIKE_OPTIONS,
    "start",
    "publish_to",
)
def detect_topic(call: Call) -> StreamJob:
    """Stream framed trade records into aggregates and alerts, written to both tables and topics."""
    source = call.source("trade_log")
    options = call.options
    job = alerts.topic_alerts_job(
        call.spark,
        source,
        call.registry(),
        call.locations,
        call.settings,
        options.start,
    )
    return alerts.publish_outputs(
        job, call.registry(), call.kafka_target, options.window_seconds
    )


@command("trades", *_STREAM_OPTIONS, *_SPIKE_OPTIONS, "start")
def detect_trades(call: Call) -> StreamJob:
    """Stream decoded trades into aggregates and alerts."""
    return alerts.trade_alerts_job(
        call.spark,
        call.source("trades"),
        call.locations,
        call.settings,
        call.options.start,
    )


@command("trades", "window_archive", *_STREAM_OPTIONS, *_SPIKE_OPTIONS)
def detect_warm(call: Call) -> StreamJob:
    """Stream aggregates and alerts, warm-starting from each symbol's last archived average."""
    archive = call.table("window_archive")
    return alerts.warm_start_job(
        call.spark, call.source("trades"), archive, call.locations, call.settings
    )


@command("trades", "output", "checkpoint", "batch_limit", *_SPIKE_OPTIONS)
def detect_on_clock(call: Call) -> StreamJob:
    """Stream aggregates and alerts over processing-time windows."""
    return wall_clock.wall_clock_job(
        call.spark, call.source("trades"), call.locations, call.settings
    )


@command("feed_messages", "instruments", *_STREAM_OPTIONS, *_SPIKE_OPTIONS)
def live_system(call: Call) -> feed.LiveSystem:
    """Stream raw messages into the basket's trades, aggregates and alerts."""
    instruments = call.table("instruments")
    return feed.live_system(
        call.spark,
        call.source("feed_messages"),
        instruments,
        call.locations,
        call.settings,
    )


@command("output_log", "wire_schemas", *_STREAM_OPTIONS, "window_seconds")
def land_outputs(call: Call) -> StreamJob:
    """Stream the aggregate and alert topics into durable tables."""
    source = call.source("output_log")
    window_seconds = call.options.window_seconds
    return landing.output_landing_job(
        call.spark, source, call.registry(), call.locations, window_seconds
    )


@command("trades", "instruments", *_STREAM_OPTIONS, *_SPIKE_OPTIONS)
def notify(call: Call) -> StreamJob:
    """Stream notifications with per-symbol thresholds and a cooldown."""
    instruments = call.table("instruments")
    return alerts.notification_job(
        call.spark, call.source("trades"), instruments, call.locations, call.settings
    )


@command("trades", "instruments", *_STREAM_OPTIONS, *_SPIKE_OPTIONS)
def watch_reactions(call: Call) -> StreamJob:
    """Stream trading activity in related listings after each alert."""
    instruments = call.table("instruments")
    return reaction.reaction_job(
        call.spark, call.source("trades"), instruments, call.locations, call.settings
    )


@command("trades", *_STREAM_OPTIONS)
def watch_silence(call: Call) -> StreamJob:
    """Stream notifications when symbols stop or resume trading."""
    return silence.silence_job(call.spark, call.source("trades"), call.locations)


@command("trades", *_STREAM_OPTIONS, "window_seconds")
def event_windows(call: Call) -> StreamJob:
    """Stream aggregates over event-time windows."""
    return windows.event_windows_job(
        call.spark, call.source("trades"), call.locations, call.options.window_seconds
    )


@command("trades", *_STREAM_OPTIONS, "window_seconds", "slide_seconds")
def sliding_windows(call: Call) -> StreamJob:
    """Stream aggregates over sliding arrival-time windows."""
    durations = call.options.window_seconds, call.options.slide_seconds
    return windows.sliding_windows_job(
        call.spark, call.source("trades"), call.locations, *durations
    )


@command("trades", *_STREAM_OPTIONS)
def dedup_trades(call: Call) -> StreamJob:
    """Stream trades, dropping duplicates redelivered by the feed."""
    return dedup.trade_dedup_job(call.spark, call.source("trades"), call.locations)


@command("trades", *_STREAM_OPTIONS)
def ticker_board(call: Call) -> StreamJob:
    """Maintain a live ticker board of the latest prices."""
    return ticker.ticker_job(call.spark, call.source("trades"), call.locations)


@command("trades", "output", "checkpoint")
def compact_board(call: Call) -> None:
    """Compact the ticker board to a snapshot of its current rows to keep reads cheap."""
    ticker.compact_board(ticker_board(call))


def start_position(text: str) -> alerts.StartPosition:
    return text if text in ("earliest", "latest") else datetime.fromisoformat(text)


def build_parser() -> argparse.ArgumentParser:
    input_help = f"Parquet data; {_KAFKA_PREFIX}SERVERS/TOPIC for a topic; {_TEXT_PREFIX}FOLDER for messages recorded one per line"
    option_specs = {
        **dict.fromkeys(
            INPUT_TABLES, {"required": True, "metavar": "LOCATION", "help": input_help}
        ),
        "name": {
            "required": True,
            "choices": sorted(discover_queries()),
            "metavar": "NAME",
            "help": "%(choices)s",
        },
        "data_dir": {
            "required": True,
            "help": "the folder that holds the standard tables",
        },
        "save_to": {"help": "store the result here instead of showing its first rows"},
        "output": {"required": True, "help": "the folder of the job's tables"},
        "checkpoint": {
            "required": True,
            "help": "the folder of the stream's progress and state",
        },
        "mode": {
            "choices": ("live", "catch-up", "finish"),
            "help": "keep running (default), stop when up to date, or also close the last windows",
        },
        "batch_limit": {
            "type": int,
            "help": "the most files or Kafka records taken from the source at once",
        },
        "disorder_ms": {
            "type": int,
            "help": "how far out of arrival order the source may deliver",
        },
        "start": {
            "type": start_position,
            "default": "earliest",
            "help": "earliest, latest or a time in ISO format",
        },
        "window_seconds": {
            "type": int,
            "default": os.environ.get("WINDOW_SECONDS", WINDOW_SECONDS),
        },
        "threshold_pct": {
            "type": float,
            "default": os.environ.get("SPIKE_THRESHOLD_PCT", THRESHOLD_PCT),
        },
        "slide_seconds": {"type": int, "default": 10},
        "partitions": {"type": int, "default": 8},
        "schema_ids": {
            "type": int,
            "nargs": 4,
            "default": astuple(DEFAULT_SCHEMA_IDS),
            "metavar": ("TRADE", "KEY", "AGGREGATE", "ALERT"),
            "help": "without --registry: the ids under which the standard layouts are registered",
        },
        "registry": {
            "metavar": "LOCATION",
            "help": "take schema ids and layouts from this table of wire schemas",
        },
        "basket": {
            "metavar": "LOCATION",
            "help": "publish only the basket of this table of instruments",
        },
        "version_no": {
            "required": True,
            "type": int,
            "help": "the registered version of the trade schema",
        },
        "publish_to": {
            "metavar": "SERVERS",
            "nargs": "?",
            "const": _default_servers(),
            "help": "also send the framed records to Kafka, by default at KAFKA_BOOTSTRAP_SERVERS",
        },
        "kafka_option": {
            "action": "append",
            "metavar": "KEY=VALUE",
            "help": "an option of Spark's Kafka connector",
        },
        "day": {"required": True, "type": date.fromisoformat},
        "cutoff": {"required": True, "type": datetime.fromisoformat},
        "load_id": {
            "required": True,
            "help": "a name for this load; one that was merged before is skipped",
        },
    }
    parser = argparse.ArgumentParser(
        prog="tickloom", description="Trade-feed analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, option_names in _COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"), help=handler.__doc__
        )
        for name in option_names:
            subparser.add_argument(f"--{name.replace('_', '-')}", **option_specs[name])
        subparser.set_defaults(function=handler, mode="live")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    call = Call(build_parser().parse_args(argv))
    result = call.options.function(call)
    if isinstance(result, Table):
        print(f"{result.location} is at version {result.version}")
    elif result is not None:
        _run_stream(result, call.options.mode)


def _run_stream(job: StreamJob | feed.LiveSystem, mode: str) -> None:
    if mode == "catch-up":
        job.catch_up()
    elif mode == "finish":
        job.finish()
    elif isinstance(job, feed.LiveSystem):
        run_live(job.publisher, job.detector)
    else:
        run_live(job)
