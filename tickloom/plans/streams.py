"""Queries that replay a table through a streaming job until the last window closes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tickloom.jobs.reports import write_daily_report
from tickloom.operators.wire import POSITION_COLUMNS
from tickloom.plans import clauses as sql
from tickloom.plans.defaults import DETECTOR_START
from tickloom.schemas import (
    AGGREGATES_TOPIC,
    ALERTS_TOPIC,
    TRADE_LOG,
    TRADES_TOPIC,
    WINDOW_ARCHIVE,
)
from tickloom.settings import DEFAULT_SPIKES, SpikeSettings
from tickloom.sources.folders import new_work_folder
from tickloom.sources.streams import FolderSource, get_table_source
from tickloom.sources.tables import load_registry, read_table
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
from tickloom.streaming.job import Locations, StreamJob


def _windows_with_alerts(job: StreamJob) -> DataFrame:
    spike_alerts = job.read(ALERTS_TOPIC).select(
        "symbol", "bucket_ms", "prev_avg_price", "change_percent"
    )
    return job.read(AGGREGATES_TOPIC).join(
        spike_alerts, ["symbol", "bucket_ms"], "left"
    )


def feed_publish_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the feed's trades as wire-format records keyed by symbol."""
    job = feed.publish_job(
        spark,
        get_table_source(data_dir, "feed_messages"),
        Locations.fresh(spark, "publisher"),
    )
    return job.finish().read(TRADES_TOPIC).drop(*POSITION_COLUMNS, "arrived_at")


def basket_topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish basket trades to a partitioned log with registered schemas and stable offsets."""
    source = get_table_source(data_dir, "feed_messages")
    locations = Locations.fresh(spark, "basket-topic")
    registry = load_registry(spark, data_dir)
    instruments = read_table(spark, data_dir, "instruments")
    return (
        feed.publish_job(spark, source, locations, registry, instruments=instruments)
        .finish()
        .read(TRADES_TOPIC)
    )


def window_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode and aggregate the trades topic, and return each window with its alert, if any."""
    source = get_table_source(data_dir, "trade_log")
    registry = load_registry(spark, data_dir)
    job = alerts.topic_alerts_job(
        spark, source, registry, Locations.fresh(spark, "detector")
    )
    return _windows_with_alerts(job.finish())


def output_publish_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the trades topic and return the wire-format aggregate and alert records the job publishes."""
    source = get_table_source(data_dir, "trade_log")
    registry = load_registry(spark, data_dir)
    job = alerts.topic_alerts_job(
        spark, source, registry, Locations.fresh(spark, "topic-to-topics")
    )
    return alerts.publish_outputs(job, registry).finish().read(alerts.OUTPUT_LOG)


def streamed_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline as deployed: publish the feed, aggregate the trades topic, and write the daily report."""
    work_dir = new_work_folder(spark, "three-stages")
    publisher = feed.publish_job(
        spark,
        get_table_source(data_dir, "feed_messages"),
        Locations.under(f"{work_dir}/feed"),
    )
    topic = FolderSource(publisher.finish().table(TRADES_TOPIC).location, TRADE_LOG)
    detector = alerts.topic_alerts_job(
        spark,
        topic,
        load_registry(spark, data_dir),
        Locations.under(f"{work_dir}/live"),
    )
    archive = FolderSource(
        detector.finish().table(AGGREGATES_TOPIC).location, WINDOW_ARCHIVE
    )
    return write_daily_report(archive.snapshot(spark), f"{work_dir}/report").read()


STREAMED_DAILY_REPORT_SQL = f"""
WITH {sql.ELEMENTS_CTE},
stops AS (
    SELECT message_id, min(element_no) AS stops_at FROM elements
    WHERE symbol IS NULL OR price IS NULL OR volume IS NULL OR trade_ms IS NULL GROUP BY ALL),
published AS (SELECT * FROM fed LEFT JOIN stops USING (message_id) WHERE stops_at IS NULL OR element_no < stops_at),
{sql.build_window_comparison_cte("published", sql.ARRIVAL_MS)}, {sql.DAILY_SUMMARY_CTE}
SELECT * EXCLUDE (alert_count), {sql.MOVER_RANK} AS mover_rank FROM days"""


def feed_to_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming pipeline on raw feed messages and return the alerts for basket symbols."""
    source = get_table_source(data_dir, "feed_messages")
    instruments = read_table(spark, data_dir, "instruments")
    pipeline = feed.live_system(
        spark, source, instruments, Locations.fresh(spark, "live-system")
    )
    return pipeline.finish().detector.read(ALERTS_TOPIC)


FEED_TO_ALERTS_STREAM_SQL = f"""
WITH {sql.ELEMENTS_CTE}, basket AS (SELECT fed.* FROM fed JOIN instruments USING (symbol) WHERE in_basket),
{sql.build_window_comparison_cte("basket", sql.ARRIVAL_MS)}
SELECT {sql.ALERT_COLUMNS} FROM compared WHERE change_percent >= 2"""


def output_topic_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest both output topics into typed tables and return their union."""
    source = get_table_source(data_dir, "output_log")
    registry = load_registry(spark, data_dir)
    job = landing.output_landing_job(
        spark, source, registry, Locations.fresh(spark, "landed-outputs")
    ).finish()
    aggregates, spike_alerts = (
        job.read(topic).select(lit(topic).alias("topic"), "*")
        for topic in landing.OUTPUT_TOPICS
    )
    return aggregates.unionByName(spike_alerts, allowMissingColumns=True)


def stream_start_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts from a detector that starts mid-stream and skips records that arrived earlier."""
    locations = Locations.fresh(spark, "late-starter")
    job = alerts.trade_alerts_job(
        spark, get_table_source(data_dir, "trades"), locations, start=DETECTOR_START
    )
    return job.finish().read(ALERTS_TOPIC)


STREAM_START_LATEST_SQL = f"""
WITH {sql.VALID_TRADES_CTE}, seen AS (SELECT * FROM usable WHERE arrived_at >= '{DETECTOR_START}'),
{sql.build_window_comparison_cte("seen", sql.ARRIVAL_MS)}
SELECT {sql.ALERT_COLUMNS} FROM compared WHERE change_percent >= 2"""


def stream_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts from a detector initialized with each symbol's latest archived average price."""
    source = get_table_source(data_dir, "trades")
    archive = read_table(spark, data_dir, "window_archive")
    job = alerts.warm_start_job(
        spark, source, archive, Locations.fresh(spark, "warm-starter")
    )
    return job.finish().read(ALERTS_TOPIC)


STREAM_WARM_START_SQL = f"""
WITH {sql.ARRIVAL_WINDOWS_CTE},
archived AS (
    SELECT symbol, last(avg_price ORDER BY bucket_ms, record_id) AS seed
    FROM window_archive WHERE isfinite(avg_price) GROUP BY ALL),
seeded AS (
    SELECT symbol, bucket_ms, window_start, avg_price, coalesce(c.prev_avg_price, seed) AS prev_avg_price,
        prev_bucket_ms IS NULL AS from_archive
    FROM compared c LEFT JOIN archived USING (symbol))
SELECT {sql.ALERT_COLUMNS}, from_archive
FROM (SELECT *, {sql.CHANGE_PERCENT} AS change_percent FROM seeded) WHERE change_percent >= 2"""


def stream_alert_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit notifications using per-symbol thresholds, with a five-minute cooldown per symbol."""
    source = get_table_source(data_dir, "trades")
    instruments = read_table(spark, data_dir, "instruments")
    job = alerts.notification_job(
        spark, source, instruments, Locations.fresh(spark, "notifier")
    )
    return job.finish().read(alerts.NOTIFICATIONS)


def stream_alert_reaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trades for other symbols with the same base asset in the two minutes after each alert."""
    source = get_table_source(data_dir, "trades")
    instruments = read_table(spark, data_dir, "instruments")
    job = reaction.reaction_job(
        spark, source, instruments, Locations.fresh(spark, "reactions")
    )
    return job.finish().read(reaction.REACTIONS)


STREAM_ALERT_REACTION_SQL = f"""
WITH {sql.ARRIVAL_WINDOWS_CTE}
SELECT a.symbol, bucket_ms, t.symbol AS related_symbol, count(*) AS trade_count, sum(volume) AS total_volume,
    avg(price) AS avg_price
FROM compared a
JOIN instruments own ON own.symbol = a.symbol
JOIN instruments other ON other.base_asset = own.base_asset AND other.symbol <> a.symbol
JOIN usable t ON t.symbol = other.symbol AND {sql.ARRIVAL_MS} BETWEEN bucket_ms + 30000 AND bucket_ms + 149999
WHERE change_percent >= 2 GROUP BY 1, 2, 3"""


def stream_event_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trades into event-time windows, dropping those more than ten minutes late or one minute early."""
    job = windows.event_windows_job(
        spark,
        get_table_source(data_dir, "trades"),
        Locations.fresh(spark, "event-windows"),
    )
    return job.finish().read(AGGREGATES_TOPIC)


STREAM_EVENT_WINDOWS_SQL = f"""
WITH {sql.VALID_TRADES_CTE}
SELECT symbol, {sql.floor_to("trade_ms", 30000)} AS bucket_ms, {sql.MEASURES}
FROM usable WHERE trade_ms BETWEEN {sql.ARRIVAL_MS} - 600000 AND {sql.ARRIVAL_MS} + 60000 GROUP BY ALL"""


def stream_sliding_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trades into 30-second arrival-time windows that slide every ten seconds."""
    locations = Locations.fresh(spark, "sliding-windows")
    job = windows.sliding_windows_job(
        spark, get_table_source(data_dir, "trades"), locations
    )
    return job.finish().read(AGGREGATES_TOPIC)


STREAM_SLIDING_WINDOWS_SQL = f"""
WITH {sql.VALID_TRADES_CTE}
SELECT symbol, bucket_ms, {sql.MEASURES}
FROM (SELECT *, {sql.floor_to(sql.ARRIVAL_MS, 10000)} - unnest([0, 10000, 20000]) AS bucket_ms FROM usable)
GROUP BY ALL"""


def stream_trade_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate trades, keeping only those that arrive within an hour of their event time."""
    job = dedup.trade_dedup_job(
        spark,
        get_table_source(data_dir, "trades"),
        Locations.fresh(spark, "clean-trades"),
    )
    return (
        job.finish()
        .read(dedup.CLEAN_TRADES)
        .select("symbol", "trade_ms", "price", "volume", "record_id")
    )


def stream_ticker_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final ticker snapshot: each symbol's latest price and day-to-date statistics."""
    job = ticker.ticker_job(
        spark, get_table_source(data_dir, "trades"), Locations.fresh(spark, "ticker")
    )
    return ticker.read_board(job.finish())


STREAM_TICKER_UPSERT_SQL = f"""
WITH {sql.DATED_TRADES_CTE}, today AS (
    SELECT * FROM dated WHERE trade_ms <= {sql.ARRIVAL_MS} + 60000
    QUALIFY trade_day = max(trade_day) OVER (PARTITION BY symbol))
SELECT symbol, trade_day, max(trade_ms) AS last_trade_ms, last(price ORDER BY trade_ms, record_id) AS last_price,
    first(price ORDER BY trade_ms, record_id) AS open_price, min(price) AS min_price, max(price) AS max_price,
    sum(volume) AS total_volume, count(*) AS trade_count, (last_price - open_price) / open_price * 100 AS move_percent
FROM today GROUP BY symbol, trade_day"""


def stream_silent_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect gaps of more than 15 minutes in which no trades arrived for a symbol."""
    job = silence.silence_job(
        spark, get_table_source(data_dir, "trades"), Locations.fresh(spark, "silences")
    )
    return silence.read_silences(job.finish())


STREAM_SILENT_SYMBOLS_SQL = f"""
WITH {sql.VALID_TRADES_CTE}, gaps AS (
    SELECT symbol, arrived_at AS last_seen_at,
        lead(arrived_at) OVER (PARTITION BY symbol ORDER BY arrived_at) AS resumed_at,
        epoch_us(coalesce(resumed_at, max(arrived_at) OVER ())) - epoch_us(arrived_at) AS gap
    FROM usable)
SELECT symbol, last_seen_at, resumed_at, gap // 1000 AS silence_ms FROM gaps WHERE gap > 900000000"""


def stream_wall_clock_windows(
    spark: SparkSession, data_dir: str, settings: SpikeSettings = DEFAULT_SPIKES
) -> DataFrame:
    """Replay trades into two processing-time windows and return the windows with alerts. Takes up to a minute."""
    trades = read_table(spark, data_dir, "trades")
    locations = Locations.fresh(spark, "wall-clock")
    return _windows_with_alerts(
        wall_clock.replay_on_wall_clock(trades, locations, settings)
    )
