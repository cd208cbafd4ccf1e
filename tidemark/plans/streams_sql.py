"""DuckDB SQL equivalents of the queries in `streams` that have exact results."""

from tidemark.plans.health_sql import age_label
from tidemark.plans.inputs_sql import (
    DELIVERED_INPUTS,
    FEATURE_MESSAGES,
    METADATA_MESSAGES,
    METRIC_MESSAGES,
    RECORDS,
    STORED_INPUTS,
    features_where,
    streamed_inputs_where,
)
from tidemark.plans.store_sql import REQUESTS

_PUBLISHED_FEATURES = features_where("closed AND NOT missed")

_AFTER_START_OFFSET = """arrival_seq > ALL (
    SELECT arrival_seq FROM sent_events WHERE arrived_at < (SELECT max(arrived_at)::DATE FROM sent_events))"""

STREAM_FEATURE_JOB = streamed_inputs_where() + _PUBLISHED_FEATURES

STREAM_FEATURE_JOB_OUT_OF_ORDER = DELIVERED_INPUTS + _PUBLISHED_FEATURES

STREAM_START_FROM_LATEST = (
    streamed_inputs_where(_AFTER_START_OFFSET) + _PUBLISHED_FEATURES
)

STREAM_SERVING_TABLE_JOB = f"""{STORED_INPUTS}
SELECT * FROM ({_PUBLISHED_FEATURES}) WHERE entity_id <> ''
QUALIFY computed_at = max(computed_at) OVER (PARTITION BY entity_id, feature_name)"""

STREAM_USER_FEATURES = f"""{STORED_INPUTS}
SELECT user_id, window_end, count(*) AS events, avg(click) AS click_rate, avg(dwell) AS avg_dwell_time
FROM assigned WHERE window_kind = 'user' AND closed AND NOT missed GROUP BY ALL"""

STREAM_LATE_QUARANTINE = f"""{STORED_INPUTS}
SELECT arrival_seq, window_kind, window_end, entity_id, event_type, dwell_time_ms, event_time
FROM assigned WHERE missed"""

STREAM_ALLOWED_LATENESS = f"""{STORED_INPUTS}
SELECT user_id, window_end, count(*) OVER so_far AS events, missed AS is_update,
    avg(click) OVER so_far AS click_rate, avg(dwell) OVER so_far AS avg_dwell_time
FROM assigned
WHERE window_kind = 'user' AND closed AND (frontier >= window_end + INTERVAL 330 SECOND) IS NOT TRUE
WINDOW so_far AS (PARTITION BY user_id, window_end ORDER BY arrival_seq)
QUALIFY missed OR lead(missed, 1, true) OVER so_far"""

STREAM_EVENT_ARCHIVE = f"""{streamed_inputs_where()}
SELECT date_trunc('hour', event_time) AS event_hour, count(*) AS events, count(DISTINCT user_id) AS users,
    count(*) FILTER (time_is_fallback) AS fallback_events, coalesce(sum(dwell_time_ms), 0)::BIGINT AS dwell_sum_ms,
    min(arrival_seq) AS first_seq, max(arrival_seq) AS last_seq
FROM valid_events GROUP BY event_hour"""

STREAM_ENRICH_EVENTS = f"""{STORED_INPUTS}
SELECT arrival_seq, user_id, content_id, event_type, dwell_time_ms, event_time, category FROM enriched"""

STREAM_RUNNING_AFFINITY = f"""{STORED_INPUTS}
SELECT user_id, hour_end AS window_end, coalesce(catalogue.category, 'Unknown') AS category, count(*) AS events
FROM enriched LEFT JOIN catalogue USING (content_id) GROUP BY ALL"""

STREAM_STORE_UPSERT = f"""WITH {RECORDS}
SELECT entity_id, feature_name, computed_at, value_double, value_json, arrival_seq, arrived_at, updates
FROM store NATURAL JOIN (SELECT entity_id, feature_name, count(*) AS updates FROM records GROUP BY ALL)"""

STREAM_HEALTH_HISTORY = f"""WITH {FEATURE_MESSAGES}, {METRIC_MESSAGES}
SELECT date_trunc('hour', arrived_at) AS arrival_hour, count(*) FILTER (is_valid AND NOT is_metric) AS feature_updates,
    count(*) FILTER (is_valid AND is_metric) AS metric_records, count(*) FILTER (NOT is_valid) AS invalid_messages,
    last(coalesce(late, 0) ORDER BY arrival_seq) FILTER (is_valid AND is_metric) AS late_events_dropped,
    last(lag_seconds ORDER BY arrival_seq) FILTER (is_valid AND is_metric) AS last_lag_seconds,
    max(lag_seconds) AS max_lag_seconds
FROM (
    SELECT *, true AS is_metric FROM sent_metrics UNION ALL BY NAME SELECT *, false AS is_metric FROM sent_features
)
GROUP BY arrival_hour"""

STREAM_CATALOGUE_JOB = f"""WITH {METADATA_MESSAGES}
SELECT content_id, arrival_seq, arrived_at, category, creator_id, publish_timestamp, count(*) OVER item AS versions
FROM sent_metadata WHERE outcome = 'accepted'
WINDOW item AS (PARTITION BY content_id)
QUALIFY arrival_seq = max(arrival_seq) OVER item"""

STREAM_LOOKUP_JOB = f"""WITH {FEATURE_MESSAGES}, {REQUESTS},
timed AS (SELECT *, max(arrived_at) OVER (ORDER BY arrival_seq) AS clock FROM sent_features QUALIFY is_valid),
seen AS (
    SELECT * FROM requests JOIN timed USING (entity_id) WHERE clock <= requested_at
    QUALIFY arrival_seq = max(arrival_seq) OVER (PARTITION BY request_id, feature_name)
)
SELECT request_id, count(feature_name) OVER (PARTITION BY request_id ORDER BY feature_name)::INT AS name_position,
    entity_id, feature_name IS NOT NULL AS found, feature_name, value_double, value_json,
    computed_at_text AS computed_at,
    CASE WHEN kind = 'DOUBLE' THEN printf('%.4f', value_double) WHEN kind = 'OBJECT' THEN value_json
        WHEN found THEN coalesce(sent_value ->> '$', 'None') END AS shown
FROM requests LEFT JOIN seen USING (request_id, entity_id) WHERE entity_id <> ''"""


def _freshness_sql(feature: str) -> str:
    last_arrival_us = f"max(epoch_us(arrived_at)) FILTER (is_valid AND feature_name = '{feature}') OVER so_far"
    return age_label(f"((refresh_us - {last_arrival_us}) // 1000000)")


STREAM_HEALTH_OVERVIEW_JOB = f"""WITH {FEATURE_MESSAGES}, {METRIC_MESSAGES},
timed AS (
    SELECT *, is_valid AND NOT is_metric AS is_update,
        (max(epoch_us(arrived_at)) OVER (PARTITION BY is_metric ORDER BY arrival_seq) + 1999999) // 2000000 * 2000000
            AS refresh_us
    FROM (
        SELECT *, true AS is_metric FROM sent_metrics UNION ALL BY NAME SELECT *, false AS is_metric FROM sent_features
    )
),
entities AS (SELECT min(refresh_us) AS since FROM timed WHERE is_update GROUP BY entity_id),
names AS (SELECT feature_name, min(refresh_us) AS since FROM timed WHERE is_update GROUP BY feature_name),
refreshes AS (
    SELECT DISTINCT refresh_us, count(*) FILTER (is_update) OVER so_far AS feature_updates,
        {_freshness_sql("click_rate")} AS click_freshness,
        {_freshness_sql("engagement_rate")} AS engagement_freshness,
        {_freshness_sql("category_affinity_score")} AS affinity_freshness,
        max(arrival_seq) FILTER (is_valid AND is_metric) OVER so_far AS last_metric
    FROM timed WINDOW so_far AS (ORDER BY refresh_us)
)
SELECT make_timestamp(refresh_us) AS refreshed_at, feature_updates,
    (SELECT count(*) FROM entities WHERE since <= refresh_us) AS active_entities,
    (SELECT count(*) FROM names WHERE since <= refresh_us) AS feature_types,
    coalesce((SELECT string_agg(feature_name, ', ' ORDER BY feature_name) FROM names WHERE since <= refresh_us),
        'Waiting...') AS feature_names,
    click_freshness, engagement_freshness, affinity_freshness, coalesce(late, 0) AS late_events_dropped, lag_seconds
FROM refreshes LEFT JOIN sent_metrics ON arrival_seq = last_metric"""
