"""Reference DuckDB SQL for the exact (non-approximate) queries in `health`."""

from tidemark.plans.inputs_sql import FEATURE_MESSAGES, METRIC_MESSAGES, RECORDS


def age_label(age: str) -> str:
    return f"CASE WHEN {age} IS NULL THEN 'Awaiting' WHEN {age} < 120 THEN {age} || 's' ELSE ({age} // 60) || 'm' END"


def _freshness_sql(feature: str) -> str:
    return age_label(f"min(age) FILTER (feature_name = '{feature}')")


def _runs_sql(field: str, is_valid: str, is_run_start: str) -> str:
    return f"""WITH {METRIC_MESSAGES},
readings AS (
    SELECT *, lag({field}) OVER (ORDER BY clock, {field}) AS before
    FROM (SELECT DISTINCT clock, {field} FROM sent_metrics WHERE clock > 0 AND {is_valid})
),
runs AS (
    SELECT run_number, min(clock) AS started_ms, max(clock) AS ended_ms, count(*) AS records,
        last({field} ORDER BY clock, {field}) AS {field}
    FROM (SELECT *, count(*) FILTER (before IS NULL OR {is_run_start}) OVER (ORDER BY clock, {field}) AS run_number
        FROM readings)
    GROUP BY run_number
)"""


HEALTH_REPORT_JOB = f"""WITH {FEATURE_MESSAGES}, {METRIC_MESSAGES},
arrivals AS (SELECT arrived_at FROM sent_features UNION ALL SELECT arrived_at FROM sent_metrics),
aged AS (
    SELECT *, (epoch_us((SELECT max(arrived_at) FROM arrivals)) - epoch_us(arrived_at)) // 1000000 AS age
    FROM sent_features WHERE is_valid
),
last_metric AS (SELECT * FROM sent_metrics WHERE is_valid QUALIFY arrival_seq = max(arrival_seq) OVER ())
SELECT count(*) AS feature_updates, count(DISTINCT entity_id) AS active_entities,
    count(DISTINCT feature_name) AS feature_types,
    coalesce(string_agg(DISTINCT feature_name, ', ' ORDER BY feature_name), 'Waiting...') AS feature_names,
    {_freshness_sql("click_rate")} AS click_freshness,
    {_freshness_sql("engagement_rate")} AS engagement_freshness,
    {_freshness_sql("category_affinity_score")} AS affinity_freshness,
    coalesce((SELECT late FROM last_metric), 0) AS late_events_dropped,
    (SELECT lag_seconds FROM last_metric) AS lag_seconds
FROM aged"""

METRICS_LATEST = f"""WITH {METRIC_MESSAGES}
SELECT coalesce(last(late ORDER BY arrival_seq), 0) AS late_events_dropped,
    coalesce(last(mark ORDER BY arrival_seq), 0) AS current_watermark,
    coalesce(last(clock ORDER BY arrival_seq), 0) AS wall_clock_time,
    last(lag_seconds ORDER BY arrival_seq) AS lag_seconds
FROM sent_metrics WHERE is_valid"""

FEATURE_FRESHNESS = f"""WITH {RECORDS},
names AS (
    SELECT unnest(['click_rate', 'avg_dwell_time', 'category_affinity_score', 'engagement_rate']) AS feature_name
    UNION SELECT feature_name FROM records
),
aged AS (
    SELECT feature_name, entity_id, max(arrived_at) AS newest,
        (epoch_us((SELECT max(arrived_at) FROM all_records)) - epoch_us(max(arrived_at))) // 1000000 AS age
    FROM records GROUP BY feature_name, entity_id
)
SELECT feature_name, max(newest) AS last_arrived_at, min(age) AS age_seconds, {age_label("min(age)")} AS age_label,
    count(entity_id) AS entities, max(age) AS stalest_age_seconds
FROM names LEFT JOIN aged USING (feature_name) GROUP BY feature_name"""

STORE_GROWTH = f"""WITH {RECORDS}
SELECT arrival_hour, count(*) FILTER (arrived_at >= arrival_hour) AS updates,
    count(DISTINCT entity_id) FILTER (arrived_at >= arrival_hour) AS updated_entities, count(*) AS total_updates,
    count(DISTINCT entity_id) AS total_entities, count(DISTINCT (entity_id, feature_name)) AS total_keys,
    count(DISTINCT feature_name) AS total_feature_types
FROM (SELECT DISTINCT date_trunc('hour', arrived_at) AS arrival_hour FROM records)
JOIN records ON arrived_at < arrival_hour + INTERVAL 1 HOUR GROUP BY arrival_hour"""

WATERMARK_STALLS = f"""{_runs_sql("mark", "mark > 0", "mark <> before")}
SELECT started_ms, ended_ms, mark AS current_watermark, records FROM runs WHERE ended_ms - started_ms >= 30000"""

LATE_COUNTER_RUNS = f"""{_runs_sql("late", "late >= 0", "late < before")}
SELECT run_number, started_ms, ended_ms, records, late AS late_events,
    sum(late) OVER (ORDER BY run_number)::BIGINT AS late_total,
    started_ms - lag(ended_ms) OVER (ORDER BY run_number) AS downtime_ms
FROM runs"""
