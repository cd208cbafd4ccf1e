"""DuckDB reference SQL for the queries in `messages`."""

from tidemark.plans.inputs_sql import (
    EVENT_MESSAGES,
    FEATURE_MESSAGES,
    METADATA_MESSAGES,
    METRIC_MESSAGES,
)

INGEST_EVENTS = f"""WITH {EVENT_MESSAGES}
SELECT * EXCLUDE (arrived_at, sent_at, outcome) FROM sent_events WHERE outcome = 'accepted'"""

INGEST_METADATA = f"""WITH {METADATA_MESSAGES}
SELECT * EXCLUDE (arrived_at, outcome) FROM sent_metadata WHERE outcome = 'accepted'"""

INGEST_FEATURE_RECORDS = f"""WITH {FEATURE_MESSAGES}
SELECT arrival_seq, entity_id, feature_name, computed_at, value_double, value_json FROM sent_features WHERE is_valid"""

INGEST_METRIC_RECORDS = f"""WITH {METRIC_MESSAGES}
SELECT arrival_seq, coalesce(late, 0) AS late_events_dropped, coalesce(mark, 0) AS current_watermark,
    coalesce(clock, 0) AS wall_clock_time, lag_seconds
FROM sent_metrics WHERE is_valid"""

INGEST_REJECT_REPORT = f"""WITH {EVENT_MESSAGES}, {METADATA_MESSAGES}
SELECT source, arrival_date, outcome, count(*) AS messages,
    count(*) / sum(count(*)) OVER (PARTITION BY source, arrival_date) AS share
FROM (
    SELECT 'event_messages' AS source, arrived_at::DATE AS arrival_date, outcome FROM sent_events
    UNION ALL SELECT 'metadata_messages', arrived_at::DATE, outcome FROM sent_metadata
)
GROUP BY source, arrival_date, outcome"""

TOPIC_COMPACTION_JOB = """
SELECT source, message_key, arrival_seq, arrived_at AT TIME ZONE 'UTC' AS arrived_at, payload
FROM (
    SELECT 'metadata_messages' AS source, * FROM metadata_messages
    UNION ALL SELECT 'feature_messages', * FROM feature_messages
)
WHERE message_key IS NOT NULL
QUALIFY arrival_seq = max(arrival_seq) OVER (PARTITION BY source, message_key) AND payload IS NOT NULL"""
