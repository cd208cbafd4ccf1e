"""Reference DuckDB SQL for the queries in `features`."""

from tidemark.plans.inputs_sql import (
    ENGAGEMENT,
    STORED_INPUTS,
    USER_RATES,
    features_where,
    streamed_inputs_where,
)

_USER_HOURS = f"""
SELECT user_id, hour_end - INTERVAL 1 HOUR AS window_start, hour_end AS window_end, count(*) AS events, {USER_RATES}
FROM enriched GROUP BY user_id, hour_end"""

CONTENT_WINDOWS = f"""
SELECT content_id, window_end - INTERVAL 15 MINUTE AS window_start, window_end, count(*) AS events,
    sum(viewed)::BIGINT AS views, sum(liked)::BIGINT AS likes_shares, {ENGAGEMENT} AS engagement_rate
FROM assigned WHERE window_kind = 'content' GROUP BY content_id, window_end"""

HOURLY_USER_FEATURES = STORED_INPUTS + _USER_HOURS

BATCH_USER_FEATURES_JOB = streamed_inputs_where("NOT time_is_fallback") + _USER_HOURS

CONTENT_ENGAGEMENT_RATE = STORED_INPUTS + CONTENT_WINDOWS

CATEGORY_AFFINITY = f"""{STORED_INPUTS}
SELECT user_id, hour_end AS window_end, category, count(*) AS events FROM enriched GROUP BY ALL"""

FEATURE_BACKFILL_JOB = STORED_INPUTS + features_where("true")

USER_DAILY_ROLLUP = f"""{STORED_INPUTS}
SELECT user_id, event_time::DATE AS event_date, count(*) AS events, count(DISTINCT hour_end) AS active_hours,
    {USER_RATES}, to_json(histogram(category))::VARCHAR AS affinity_json
FROM enriched GROUP BY user_id, event_date"""

TRAILING_USER_FEATURES = f"""{STORED_INPUTS}
SELECT user_id, window_end, count(*) AS events, count(DISTINCT hour_end) AS active_hours, {USER_RATES}
FROM (SELECT DISTINCT user_id, hour_end AS window_end FROM enriched) JOIN enriched USING (user_id)
WHERE event_time >= window_end - INTERVAL 24 HOUR AND event_time < window_end
GROUP BY user_id, window_end"""

INCREMENTAL_USER_FEATURES = f"""{STORED_INPUTS}
SELECT user_id, hour_end AS window_end, count(*) AS events, {USER_RATES},
    min(arrived_at::DATE) AS first_load, max(arrived_at::DATE) AS last_load, count(DISTINCT arrived_at::DATE) AS loads
FROM enriched GROUP BY user_id, hour_end"""

RESENT_EVENT_IMPACT = f"""{STORED_INPUTS},
sent AS ({_USER_HOURS}),
once AS (
    SELECT user_id, hour_end AS window_end, count(*) AS events, {USER_RATES}
    FROM (SELECT DISTINCT user_id, content_id, event_type, dwell_time_ms, event_time, hour_end, click, dwell
        FROM enriched)
    GROUP BY user_id, hour_end
)
SELECT user_id, window_end, sent.events, once.events AS events_once, sent.click_rate,
    once.click_rate AS click_rate_once, sent.avg_dwell_time, once.avg_dwell_time AS avg_dwell_time_once
FROM sent JOIN once USING (user_id, window_end) WHERE once.events < sent.events"""

POINT_IN_TIME_FEATURES = f"""{STORED_INPUTS}
SELECT arrival_seq, u.window_end AS user_window_end, click_rate, avg_dwell_time,
    c.window_end AS content_window_end, engagement_rate
FROM valid_events e
ASOF LEFT JOIN ({_USER_HOURS}) u ON e.user_id = u.user_id AND e.event_time >= u.window_end
ASOF LEFT JOIN ({CONTENT_WINDOWS}) c ON e.content_id = c.content_id AND e.event_time >= c.window_end"""
