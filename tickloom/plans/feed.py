"""Queries over captured feed messages."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs.intake import read_accepted, ingest_feed, quarantine_feed
from tickloom.jobs.replay import replay_feed
from tickloom.operators import feed_health
from tickloom.plans import clauses as sql
from tickloom.sources.folders import new_work_folder
from tickloom.sources.tables import read_table


def feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the messages into a trades table and return the accepted trades."""
    table = ingest_feed(
        read_table(spark, data_dir, "feed_messages"),
        new_work_folder(spark, "feed-trades"),
    )
    return read_accepted(table).select(
        "message_id",
        "element_no",
        "symbol",
        "price",
        "volume",
        "trade_ms",
        "received_at",
    )


FEED_INGEST_SQL = f"""
WITH {sql.ELEMENTS_CTE} SELECT message_id, element_no, symbol, price, volume, trade_ms, received_at FROM fed"""


def feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the messages and elements that cannot be ingested, and return them with the rejection reason."""
    table = quarantine_feed(
        read_table(spark, data_dir, "feed_messages"),
        new_work_folder(spark, "feed-quarantine"),
    )
    return table.read().select("message_id", "element_no", "reason", "bad_field")


FEED_REJECTS_SQL = f"""
WITH {sql.ELEMENTS_CTE}
SELECT message_id, element_no, 'bad_element' AS reason, bad_field FROM elements WHERE bad_field IS NOT NULL
UNION ALL SELECT message_id, -1, 'not_object', NULL FROM messages WHERE NOT is_object
UNION ALL SELECT message_id, -1, 'no_data', NULL FROM messages WHERE kind = 'trade' AND NOT has_data"""


def feed_connection_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each connection's message counts by type, resent messages and longest gap between messages."""
    return feed_health.compute_connection_health(
        read_table(spark, data_dir, "feed_messages")
    )


FEED_CONNECTION_HEALTH_SQL = f"""
WITH {sql.MESSAGES_CTE}, ordered AS (
    SELECT *, lag(raw_text) OVER w AS text_before, epoch_us(received_at) - lag(epoch_us(received_at)) OVER w AS gap
    FROM messages WINDOW w AS (PARTITION BY connection_id ORDER BY received_at, message_id))
SELECT connection_id, min(received_at) AS first_at, max(received_at) AS last_at,
    count(*) FILTER (kind = 'trade') AS trade_messages,
    count(*) FILTER (kind = 'ping') AS ping_messages,
    count(*) FILTER (is_object AND coalesce(kind, '') NOT IN ('trade', 'ping')) AS other_messages,
    count(*) FILTER (NOT is_object) AS malformed_messages,
    count(*) FILTER (kind = 'trade' AND raw_text = text_before) AS resent_messages,
    max(gap) AS longest_silence_us
FROM ordered GROUP BY ALL"""


def subscription_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile subscriptions with trades, flagging subscriptions with no trades and trades with no subscription."""
    messages, subscriptions = (
        read_table(spark, data_dir, name) for name in ("feed_messages", "subscriptions")
    )
    return feed_health.compute_subscription_coverage(messages, subscriptions)


SUBSCRIPTION_COVERAGE_SQL = f"""
WITH {sql.ELEMENTS_CTE},
asked AS (SELECT connection_id, symbol, count(DISTINCT sent_at) AS requests FROM subscriptions GROUP BY ALL),
got AS (SELECT connection_id, symbol, count(*) AS n, min(received_at) AS first_trade_at FROM fed GROUP BY ALL)
SELECT connection_id, symbol, coalesce(requests, 0) AS request_count, coalesce(n, 0) AS trade_count, first_trade_at,
    CASE WHEN n IS NULL THEN 'silent' WHEN requests IS NULL THEN 'unsolicited' ELSE 'served' END AS coverage
FROM asked FULL JOIN got USING (connection_id, symbol)"""


def feed_uptime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time covered by an active subscription, and by overlapping subscriptions, per symbol and day."""
    return feed_health.compute_uptime(
        *(
            read_table(spark, data_dir, name)
            for name in ("feed_messages", "subscriptions")
        )
    )


FEED_UPTIME_SQL = f"""
WITH days AS (SELECT DISTINCT {sql.floor_to("epoch_us(received_at)", 86400000000)} AS midnight FROM feed_messages),
grid AS (SELECT DISTINCT symbol, midnight FROM subscriptions, days),
asked AS (SELECT connection_id, symbol, epoch_us(min(sent_at)) AS a FROM subscriptions GROUP BY ALL),
heard AS (SELECT connection_id, epoch_us(max(received_at)) AS b FROM feed_messages GROUP BY ALL),
spans AS (
    SELECT symbol, midnight, greatest(a, midnight) AS opens, least(b, midnight + 86400000000) AS closes
    FROM asked JOIN heard USING (connection_id) JOIN grid USING (symbol) WHERE opens < closes),
moments AS (
    SELECT symbol, midnight, unnest([opens, closes]) AS t FROM spans
    UNION SELECT symbol, midnight, unnest([midnight, midnight + 86400000000]) FROM grid),
stretches AS (
    SELECT symbol, midnight, lead(t) OVER (PARTITION BY symbol, midnight ORDER BY t) - t AS us,
        count(*) FILTER (opens <= t AND t < closes) AS live, count(*) FILTER (opens = t) AS opened
    FROM moments LEFT JOIN spans USING (symbol, midnight) GROUP BY symbol, midnight, t)
SELECT symbol, {sql.millis_to_date("(midnight // 1000)")} AS capture_day, sum(opened)::BIGINT AS connection_count,
    sum(if(live >= 1, us, 0))::BIGINT AS covered_us, sum(if(live >= 2, us, 0))::BIGINT AS overlap_us,
    count(us) FILTER (live = 0) AS gap_count, coalesce(max(us) FILTER (live = 0), 0) AS longest_gap_us
FROM stretches GROUP BY symbol, midnight"""


def feed_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the messages through ingestion, aggregation and alerting, and return the daily report."""
    return replay_feed(
        read_table(spark, data_dir, "feed_messages"),
        new_work_folder(spark, "feed-replay"),
    ).read()


FEED_TO_REPORT_SQL = f"""
WITH {sql.ELEMENTS_CTE}, {sql.build_window_comparison_cte("fed", sql.ARRIVAL_MS)}, {sql.DAILY_SUMMARY_CTE}
SELECT * EXCLUDE (record_count, total_volume), {sql.MOVER_RANK} AS mover_rank FROM days"""
