"""Expressions and CTEs shared by the DuckDB reference queries in this package."""


def floor_to(value: str, multiple: int | str) -> str:
    return f"({value} - (({value} % {multiple}) + {multiple}) % {multiple})"


def millis_to_date(millis: str) -> str:
    return f"(DATE '1970-01-01' + ({floor_to(millis, 86400000)} // 86400000)::INTEGER)"


ARRIVAL_MS = "(epoch_us(arrived_at) // 1000)"
CHANGE_PERCENT = "abs((avg_price - prev_avg_price) / nullif(prev_avg_price, 0) * 100)"
MEASURES = """min(trade_ms) AS window_start, max(trade_ms) AS window_end, avg(price) AS avg_price,
    min(price) AS min_price, max(price) AS max_price, sum(volume) AS total_volume, count(*) AS trade_count"""
ALERT_COLUMNS = "symbol, bucket_ms, window_start, prev_avg_price, avg_price AS curr_avg_price, change_percent"

VALID_TRADES_CTE = """usable AS (
    SELECT * FROM trades WHERE symbol IS NOT NULL AND trade_ms IS NOT NULL AND isfinite(price) AND isfinite(volume))"""
POSITIVE_TRADES_CTE = f"{VALID_TRADES_CTE}, positive AS (SELECT * FROM usable WHERE price > 0 AND volume > 0)"
DATED_TRADES_CTE = f"""{POSITIVE_TRADES_CTE}, dated AS (
    SELECT *, {millis_to_date("trade_ms")} AS trade_day FROM positive
    WHERE trade_ms BETWEEN -62135596800000 AND 253402300799999)"""

VALID_RECORDS_CTE = f"""records AS (
    SELECT DISTINCT *, {millis_to_date("bucket_ms")} AS trade_day FROM window_archive
    WHERE isfinite(avg_price) AND isfinite(min_price) AND isfinite(max_price) AND isfinite(total_volume)
        AND trade_count > 0)"""
POSITIVE_RECORDS_CTE = (
    f"{VALID_RECORDS_CTE}, priced AS (SELECT * FROM records WHERE avg_price > 0)"
)
HISTORY_WINDOW_SPEC = "PARTITION BY symbol ORDER BY bucket_ms, record_id"
HOURLY_CLOSES_CTE = f"""{POSITIVE_RECORDS_CTE}, closes AS (
    SELECT symbol, {floor_to("bucket_ms", 3600000)} AS hour_ms, last(avg_price ORDER BY bucket_ms, record_id) AS price
    FROM priced GROUP BY ALL)"""
HOURLY_RETURNS_CTE = f"""{HOURLY_CLOSES_CTE}, hourly AS (
    SELECT c.symbol, c.hour_ms, ln(c.price / p.price) AS r
    FROM closes c JOIN closes p ON p.symbol = c.symbol AND p.hour_ms = c.hour_ms - 3600000)"""

MESSAGES_CTE = """texts AS (
    SELECT *, CASE WHEN json_valid(raw_text) THEN raw_text ELSE 'null' END::JSON AS body FROM feed_messages),
messages AS (
    SELECT *, json_type(body) = 'OBJECT' AS is_object, body ->> '$.type' AS kind,
        coalesce(json_type(body, '$.data') = 'ARRAY', false) AS has_data
    FROM texts)"""
ELEMENTS_CTE = f"""{MESSAGES_CTE}, listed AS (
    SELECT message_id, connection_id, received_at, unnest(json_extract(body, '$.data[*]')) AS e,
        unnest(range(json_array_length(body, '$.data')::BIGINT))::INTEGER AS element_no
    FROM messages WHERE kind = 'trade' AND has_data),
typed AS (
    SELECT * EXCLUDE (e),
        CASE WHEN json_type(e, '$.s') = 'VARCHAR' THEN e ->> '$.s' END AS symbol,
        CASE WHEN json_type(e, '$.p') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN (e ->> '$.p')::DOUBLE END AS price,
        CASE WHEN json_type(e, '$.v') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN (e ->> '$.v')::DOUBLE END AS volume,
        CASE WHEN json_type(e, '$.t') IN ('BIGINT', 'UBIGINT') THEN try_cast(e ->> '$.t' AS BIGINT) END AS trade_ms
    FROM listed),
elements AS (
    SELECT *, CASE WHEN symbol IS NULL THEN 's' WHEN isfinite(price) IS NOT TRUE THEN 'p'
        WHEN isfinite(volume) IS NOT TRUE THEN 'v' WHEN trade_ms IS NULL THEN 't' END AS bad_field
    FROM typed),
fed AS (SELECT *, received_at AS arrived_at FROM elements WHERE bad_field IS NULL)"""


def build_window_comparison_cte(trades_table: str, millis: str) -> str:
    """Build the CTEs ``windows`` (30-second aggregates) and ``compared`` (adds the previous window and the change)."""
    return f"""windows AS (
    SELECT symbol, {floor_to(millis, 30000)} AS bucket_ms, {MEASURES} FROM {trades_table} GROUP BY ALL),
compared AS (
    SELECT *, {CHANGE_PERCENT} AS change_percent FROM (
        SELECT *, lag(avg_price) OVER w AS prev_avg_price, lag(bucket_ms) OVER w AS prev_bucket_ms
        FROM windows WINDOW w AS (PARTITION BY symbol ORDER BY bucket_ms)))"""


EVENT_WINDOWS_CTE = (
    f"{VALID_TRADES_CTE}, {build_window_comparison_cte('usable', 'trade_ms')}"
)
ARRIVAL_WINDOWS_CTE = (
    f"{VALID_TRADES_CTE}, {build_window_comparison_cte('usable', ARRIVAL_MS)}"
)

DAILY_SUMMARY_CTE = f"""days AS (
    SELECT symbol, {millis_to_date("bucket_ms")} AS trade_day, count(*) AS record_count,
        sum(c.trade_count)::BIGINT AS trade_count, count(*) FILTER (change_percent >= 2) AS alert_count,
        sum(c.total_volume) AS total_volume, stddev_samp(c.avg_price) AS volatility,
        min(c.min_price) AS min_price, max(c.max_price) AS max_price,
        sum(c.avg_price * c.trade_count) / sum(c.trade_count) AS avg_price,
        (arg_max(c.avg_price, bucket_ms) - arg_min(c.avg_price, bucket_ms))
            / nullif(arg_min(c.avg_price, bucket_ms), 0) * 100 AS move_percent
    FROM compared c GROUP BY 1, 2)"""
MOVER_RANK = "row_number() OVER (PARTITION BY trade_day ORDER BY abs(move_percent) DESC NULLS LAST, symbol)::INT"
