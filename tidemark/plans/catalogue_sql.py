"""Reference DuckDB SQL for the queries in `catalogue`."""

from tidemark.plans.inputs_sql import CATALOGUE, CHANGELOG, ENGAGEMENT, STORED_INPUTS

METADATA_LATEST = f"""WITH {CHANGELOG}, {CATALOGUE}
SELECT content_id, arrival_seq, category, creator_id, publish_timestamp, versions
FROM catalogue JOIN (SELECT content_id, count(*) AS versions FROM changelog GROUP BY ALL) USING (content_id)"""

METADATA_CATEGORY_HISTORY = f"""WITH {CHANGELOG},
named AS (SELECT content_id, arrival_seq, coalesce(category, 'Unknown') AS category FROM changelog),
starts AS (
    SELECT * FROM named
    QUALIFY category IS DISTINCT FROM lag(category) OVER (PARTITION BY content_id ORDER BY arrival_seq)
),
spans AS (
    SELECT content_id, arrival_seq AS from_seq, lead(arrival_seq) OVER item AS to_seq,
        row_number() OVER item AS version, category
    FROM starts WINDOW item AS (PARTITION BY content_id ORDER BY arrival_seq)
)
SELECT spans.*, count(*) AS records FROM spans JOIN named USING (content_id)
WHERE arrival_seq >= from_seq AND (to_seq IS NULL OR arrival_seq < to_seq) GROUP BY ALL"""

ENRICH_AS_OF_ARRIVAL = f"""{STORED_INPUTS}
SELECT arrival_seq, user_id, content_id, event_type, dwell_time_ms, event_time, category, metadata_seq FROM enriched"""

ENRICH_FROM_SNAPSHOT = f"""{STORED_INPUTS}
SELECT e.arrival_seq, user_id, content_id, event_type, dwell_time_ms, event_time,
    coalesce(category, 'Unknown') AS category, c.arrival_seq IS NOT NULL AS is_listed
FROM valid_events e LEFT JOIN catalogue c USING (content_id)"""

ENRICHMENT_MISS_REPORT = f"""{STORED_INPUTS},
explained AS (
    SELECT event_time::DATE AS event_date, content_id,
        CASE WHEN content_id IS NULL THEN 'no_content_id'
            WHEN content_id NOT IN (SELECT content_id FROM changelog) THEN 'never_listed'
            WHEN metadata_seq IS NULL THEN 'not_yet_listed'
            WHEN listed_category IS NULL THEN 'null_category' ELSE 'matched' END AS outcome
    FROM enriched
)
SELECT event_date, outcome, count(*) AS events, count(DISTINCT content_id) AS contents,
    count(*) / sum(count(*)) OVER (PARTITION BY event_date) AS share
FROM explained GROUP BY event_date, outcome"""

AFFINITY_RESTATEMENT = f"""{STORED_INPUTS},
original AS (SELECT user_id, hour_end, category, count(*) AS n FROM enriched GROUP BY ALL),
restated AS (
    SELECT user_id, hour_end, coalesce(catalogue.category, 'Unknown') AS category, count(*) AS n
    FROM enriched LEFT JOIN catalogue USING (content_id) GROUP BY ALL
)
SELECT user_id, hour_end AS window_end, category, coalesce(original.n, 0) AS original_events,
    coalesce(restated.n, 0) AS restated_events
FROM original FULL JOIN restated USING (user_id, hour_end, category) WHERE original.n IS DISTINCT FROM restated.n"""

CATEGORY_CREATOR_ENGAGEMENT = f"""{STORED_INPUTS}
SELECT event_time::DATE AS event_date, dimension, member, count(DISTINCT content_id) AS contents,
    count(DISTINCT user_id) AS users, sum(viewed)::BIGINT AS views, sum(liked)::BIGINT AS likes_shares,
    {ENGAGEMENT} AS engagement_rate
FROM (SELECT *, unnest(['category', 'creator']) AS dimension, unnest([category, creator_id]) AS member FROM enriched)
WHERE content_id IS NOT NULL GROUP BY event_date, dimension, member"""
