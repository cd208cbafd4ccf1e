"""DuckDB reference SQL for the queries in `lateness`."""

from tidemark.plans.inputs_sql import STORED_INPUTS, features_where


def _ms(timestamp_expr: str) -> str:
    """Build SQL that truncates a timestamp to epoch milliseconds; `epoch_ms` alone would round."""
    return f"epoch_ms(date_trunc('millisecond', {timestamp_expr}))"


_LATE = f"coalesce({_ms('event_time')} < {_ms('frontier')} - 30001, false)"

_PAIRS = f"""
losses AS (
    SELECT entity_id, window_end AS computed_at, window_kind, count(*) FILTER (missed) AS missed_events
    FROM assigned GROUP BY ALL
),
pairs AS (
    SELECT entity_id, feature_name, computed_at AS window_end, missed_events, batch.value_double AS batch_value,
        streamed.value_double AS streamed_value, streamed_value - batch_value AS difference
    FROM ({features_where("true")}) batch
    LEFT JOIN ({features_where("NOT missed")}) streamed USING (entity_id, feature_name, computed_at)
    JOIN losses USING (entity_id, computed_at)
    WHERE batch.value_json IS NULL AND (window_kind = 'content') = (feature_name = 'engagement_rate')
)"""

EVENT_WATERMARKS = f"""{STORED_INPUTS}
SELECT arrival_seq, {_ms("event_time")} AS event_ms, {_ms("frontier")} - 30001 AS watermark_ms, {_LATE} AS is_late,
    missed AS misses_hour
FROM assigned WHERE window_kind = 'user'"""

LATE_EVENT_COUNTS = f"""{STORED_INPUTS}
SELECT *, sum(late_events) OVER (ORDER BY arrival_minute)::BIGINT AS late_total
FROM (
    SELECT date_trunc('minute', arrived_at) AS arrival_minute, count(*) FILTER (window_kind = 'user') AS events,
        count(*) FILTER (window_kind = 'user' AND {_LATE}) AS late_events,
        count(*) FILTER (window_kind = 'user' AND missed) AS hour_drops,
        count(*) FILTER (window_kind = 'content' AND missed) AS sliding_drops
    FROM assigned GROUP BY ALL
)"""

FAST_CLOCK_REPORT = f"""{STORED_INPUTS},
leaders AS (
    SELECT arrival_seq, user_id, {_ms("event_time")} AS ms, ms - {_ms("arrived_at")} AS ahead
    FROM enriched WHERE frontier IS NULL OR {_ms("event_time")} > {_ms("frontier")}
)
SELECT l.user_id, count(DISTINCT l.arrival_seq) AS fast_leaders, max(ahead) AS max_ahead_ms,
    count(*) FILTER (ms - {_ms("event_time")} > 30001) AS late_followers,
    count(*) FILTER (ms - epoch_ms(hour_end) >= 30000) AS dropped_followers
FROM enriched e ASOF JOIN leaders l ON e.arrival_seq >= l.arrival_seq WHERE ahead > 0 GROUP BY ALL"""

WINDOW_CLOSE_DELAY = f"""{STORED_INPUTS},
closings AS (
    SELECT window_end, min(arrival_seq) AS closing_seq,
        {_ms("arg_min(arrived_at, arrival_seq)")} - epoch_ms(window_end) AS delay_ms
    FROM (SELECT DISTINCT window_end FROM assigned) JOIN valid_events ON event_time >= window_end + INTERVAL 30 SECOND
    GROUP BY window_end
)
SELECT window_kind, window_end, count(*) AS events, closing_seq, delay_ms,
    count(*) FILTER (arrival_seq > closing_seq) AS missed_events
FROM assigned LEFT JOIN closings USING (window_end) GROUP BY ALL"""

WATERMARK_DELAY_SWEEP = f"""{STORED_INPUTS},
settings AS (
    SELECT window_kind, unnest([0, 30, 90, 300, 3600]) AS delay_seconds
    FROM (SELECT unnest(['user', 'content']) AS window_kind)
),
losses AS (
    SELECT window_kind, delay_seconds, entity_id, window_end, count(*) AS n,
        count(*) FILTER (frontier >= window_end + to_seconds(delay_seconds)) AS lost
    FROM assigned JOIN settings USING (window_kind) GROUP BY ALL
)
SELECT window_kind, delay_seconds, coalesce(sum(n), 0)::BIGINT AS assignments,
    coalesce(sum(lost), 0)::BIGINT AS missed_assignments, count(n) AS windows,
    count(*) FILTER (lost > 0) AS damaged_windows, count(*) FILTER (lost = n) AS lost_windows
FROM settings LEFT JOIN losses USING (window_kind, delay_seconds) GROUP BY window_kind, delay_seconds"""

ON_TIME_FEATURE_REPLAY = STORED_INPUTS + features_where("closed AND NOT missed")

BATCH_STREAM_SKEW = (
    f"{STORED_INPUTS}, {_PAIRS} SELECT * FROM pairs WHERE missed_events > 0"
)

SKEW_DAILY_SUMMARY = f"""{STORED_INPUTS}, {_PAIRS}
SELECT feature_name, window_end::DATE AS window_date, count(*) AS windows,
    count(*) FILTER (streamed_value IS NULL) AS lost_windows,
    count(*) FILTER (streamed_value <> batch_value) AS changed_windows,
    avg(abs(difference)) AS mean_abs_difference, max(abs(difference)) AS max_abs_difference
FROM pairs GROUP BY ALL"""

LATE_WINDOW_CORRECTION = STORED_INPUTS + features_where(
    "(window_kind, entity_id, window_end) IN (SELECT (window_kind, entity_id, window_end) FROM assigned WHERE missed)"
)
