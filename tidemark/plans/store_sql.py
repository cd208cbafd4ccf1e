"""DuckDB reference SQL for the queries in `store`."""

from tidemark.plans.inputs_sql import RECORDS, STORED_INPUTS, features_where

REQUESTS = r"""
requests AS (
    SELECT DISTINCT request_id, requested_at AT TIME ZONE 'UTC' AS requested_at,
        regexp_replace(search_id, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS entity_id
    FROM lookup_requests
)"""

ENTITY_LOOKUP = f"""WITH {RECORDS}, {REQUESTS}
SELECT request_id, feature_name,
    row_number() OVER (PARTITION BY request_id ORDER BY feature_name)::INT AS name_position,
    entity_id, computed_at, value_double, value_json
FROM requests JOIN store USING (entity_id)"""

ENTITY_LOOKUP_AS_OF = f"""WITH {RECORDS}, {REQUESTS}
SELECT request_id, feature_name, entity_id, arrival_seq, computed_at, value_double, value_json,
    (epoch_us(requested_at) - epoch_us(arrived_at)) // 1000000 AS age_seconds
FROM requests JOIN records USING (entity_id) WHERE arrived_at <= requested_at
QUALIFY arrival_seq = max(arrival_seq) OVER (PARTITION BY request_id, feature_name)"""

ENTITY_FEATURE_VECTORS = f"""WITH {RECORDS}
SELECT entity_id,
    CASE count(*) FILTER (feature_name = 'engagement_rate')
        WHEN 0 THEN 'user' WHEN count(*) THEN 'content' ELSE 'both' END AS entity_kind,
    first(value_double) FILTER (feature_name = 'click_rate') AS click_rate,
    first(value_double) FILTER (feature_name = 'avg_dwell_time') AS avg_dwell_time,
    first(value_json) FILTER (feature_name = 'category_affinity_score') AS category_affinity_score,
    first(value_double) FILTER (feature_name = 'engagement_rate') AS engagement_rate,
    min(computed_at) AS oldest_computed_at, max(computed_at) AS newest_computed_at
FROM store WHERE feature_name IN ('click_rate', 'avg_dwell_time', 'category_affinity_score', 'engagement_rate')
GROUP BY entity_id"""

BACKFILL_MERGE_INTO_STORE = f"""{STORED_INPUTS}, {RECORDS},
candidates AS (
    SELECT * FROM ({features_where("entity_id <> ''")}) WHERE value_json IS NULL
    QUALIFY computed_at = max(computed_at) OVER (PARTITION BY entity_id, feature_name)
),
outcomes AS (
    SELECT entity_id, feature_name,
        CASE WHEN s.arrival_seq IS NULL THEN 'inserted' WHEN c.computed_at IS NULL THEN 'untouched'
            WHEN s.computed_at IS NULL OR s.computed_at <= c.computed_at THEN 'updated' ELSE 'kept' END AS outcome
    FROM store s FULL JOIN candidates c USING (entity_id, feature_name)
)
SELECT candidates.*, outcome FROM candidates NATURAL JOIN outcomes WHERE outcome IN ('inserted', 'updated')
UNION ALL
SELECT entity_id, feature_name, computed_at, value_double, value_json, outcome
FROM store NATURAL JOIN outcomes WHERE outcome IN ('kept', 'untouched')"""

STORE_DAILY_VERSIONS = f"""WITH {RECORDS},
versions AS (
    SELECT version_date, entity_id, feature_name, computed_at, value_double, value_json
    FROM (SELECT DISTINCT arrived_at::DATE AS version_date FROM records)
    JOIN records ON arrived_at::DATE <= version_date
    QUALIFY arrival_seq = max(arrival_seq) OVER (PARTITION BY version_date, entity_id, feature_name)
)
SELECT *, CASE row_number() OVER history WHEN 1 THEN 'inserted' ELSE 'updated' END AS change_kind
FROM versions WINDOW history AS (PARTITION BY entity_id, feature_name ORDER BY version_date)
QUALIFY change_kind = 'inserted' OR computed_at IS DISTINCT FROM lag(computed_at) OVER history
    OR value_double IS DISTINCT FROM lag(value_double) OVER history
    OR value_json IS DISTINCT FROM lag(value_json) OVER history"""

STALE_OVERWRITE_AUDIT = f"""WITH {RECORDS}
SELECT arrival_seq, entity_id, feature_name, computed_at, max(computed_at) OVER history AS newest_computed_at,
    lead(arrival_seq) OVER history IS NULL AS still_served
FROM records WINDOW history AS (PARTITION BY entity_id, feature_name ORDER BY arrival_seq)
QUALIFY computed_at < newest_computed_at"""

FEATURE_HISTORY_DEDUP = f"""WITH {RECORDS}
SELECT entity_id, feature_name, computed_at, last(value_double ORDER BY arrival_seq) AS value_double,
    last(value_json ORDER BY arrival_seq) AS value_json, count(*) AS deliveries,
    count(DISTINCT (value_double, value_json)) AS distinct_values, min(arrival_seq) AS first_seq,
    max(arrival_seq) AS last_seq
FROM records WHERE computed_at IS NOT NULL GROUP BY entity_id, feature_name, computed_at"""

FEATURE_RECORD_VALIDATION = f"""WITH {RECORDS},
known AS (
    SELECT *, json_extract(try_cast(value_json AS JSON), '$.*') AS counts FROM records
    WHERE feature_name IN ('click_rate', 'avg_dwell_time', 'category_affinity_score', 'engagement_rate')
),
broken AS (
    SELECT arrival_seq, 'missing_key' AS broken_rule FROM all_records ANTI JOIN records USING (arrival_seq)
    UNION ALL SELECT arrival_seq, 'unknown_feature' FROM records ANTI JOIN known USING (arrival_seq)
    UNION ALL SELECT arrival_seq, 'bad_value' FROM known WHERE CASE feature_name
        WHEN 'click_rate' THEN value_double BETWEEN 0 AND 1
        WHEN 'engagement_rate' THEN isfinite(value_double) AND value_double >= 0
        WHEN 'avg_dwell_time' THEN isfinite(value_double)
        ELSE list_bool_and([regexp_full_match(n::VARCHAR, '[1-9][0-9]*') FOR n IN counts]) END IS NOT TRUE
    UNION ALL SELECT arrival_seq, 'bad_window' FROM known WHERE computed_at IS NULL
        OR computed_at <> time_bucket(to_minutes(if(feature_name = 'engagement_rate', 5, 60)), computed_at)
    UNION ALL SELECT arrival_seq, 'early' FROM known WHERE computed_at > arrived_at
)
SELECT arrival_seq, broken_rule, entity_id, feature_name FROM broken JOIN all_records USING (arrival_seq)"""

FEATURE_DRIFT = f"""WITH {RECORDS},
samples AS (
    SELECT feature_name, computed_at::DATE AS feature_date, value_double AS x FROM records WHERE computed_at IS NOT NULL
    QUALIFY arrival_seq = max(arrival_seq) OVER (PARTITION BY entity_id, feature_name, computed_at) AND isfinite(x)
),
sides AS (
    SELECT *, x AS today, NULL AS yesterday FROM samples
    UNION ALL SELECT feature_name, feature_date + 1, x, NULL, x FROM samples
),
shares AS (
    SELECT *, count(today) OVER up_to / count(today) OVER whole
        - count(yesterday) OVER up_to / count(yesterday) OVER whole AS gap
    FROM sides WINDOW whole AS (PARTITION BY feature_name, feature_date),
        up_to AS (PARTITION BY feature_name, feature_date ORDER BY x)
)
SELECT feature_name, feature_date, count(today) AS value_count, count(yesterday) AS previous_count,
    quantile_disc(today, 0.5) AS median_value, quantile_disc(yesterday, 0.5) AS previous_median,
    max(abs(gap)) AS distance
FROM shares GROUP BY ALL HAVING value_count > 0 AND previous_count > 0"""
