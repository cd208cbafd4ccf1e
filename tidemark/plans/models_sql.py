"""DuckDB reference SQL for the queries in `models` that have exact results."""

from tidemark.plans.features_sql import CONTENT_WINDOWS
from tidemark.plans.inputs_sql import RECORDS, STORED_INPUTS

_VISITS = f"""{STORED_INPUTS},
visits AS (
    SELECT user_id, content_id, event_time, enriched.arrival_seq, viewed, liked,
        coalesce(catalogue.category, 'Unknown') AS category
    FROM enriched LEFT JOIN catalogue USING (content_id) WHERE content_id IS NOT NULL
)"""


def _pagerank_step(step: int) -> str:
    return f""",
rank_{step + 1} AS MATERIALIZED (
    SELECT content_id, moves_in, moves_out, 0.85 * coalesce(received, 0) + (
        SELECT (0.15 + 0.85 * sum(if(moves_out = 0, score, 0))) / count(*) FROM rank_{step}) AS score
    FROM items LEFT JOIN (
        SELECT target AS content_id, sum(score / moves_out) AS received
        FROM moves JOIN rank_{step} ON source = rank_{step}.content_id GROUP BY target
    ) USING (content_id)
)"""


def _propagation_step(step: int) -> str:
    return f""",
users_{step} AS MATERIALIZED (
    SELECT user_id, scored.category, sum(score / user_events) AS score
    FROM counted JOIN (FROM known UNION ALL FROM items_{step}) scored USING (content_id) GROUP BY ALL
),
items_{step + 1} AS MATERIALIZED (
    SELECT content_id, users_{step}.category, sum(score / item_events) AS score
    FROM counted JOIN users_{step} USING (user_id) WHERE counted.category = 'Unknown' GROUP BY ALL
)"""


TRENDING_CONTENT = f"""{STORED_INPUTS}
SELECT window_end,
    row_number() OVER (PARTITION BY window_end ORDER BY engagement_rate DESC, views DESC, content_id)::INT AS place,
    content_id, views, likes_shares, engagement_rate
FROM ({CONTENT_WINDOWS}) WHERE engagement_rate > 0 QUALIFY place <= 10"""

USER_TOP_CATEGORIES = f"""WITH {RECORDS},
maps AS (
    SELECT entity_id, try_cast(value_json AS JSON) AS counts FROM records
    WHERE feature_name = 'category_affinity_score' AND computed_at IS NOT NULL
    QUALIFY arrival_seq = max(arrival_seq) OVER (PARTITION BY entity_id, computed_at)
),
totals AS (
    SELECT entity_id, category, sum(try_cast(n AS BIGINT))::BIGINT AS events
    FROM (SELECT entity_id, unnest(json_keys(counts)) AS category, unnest(counts -> '$.*')::VARCHAR AS n FROM maps)
    WHERE regexp_full_match(n, '[1-9][0-9]*') GROUP BY ALL
)
SELECT entity_id, row_number() OVER (PARTITION BY entity_id ORDER BY events DESC, category)::INT AS place, category,
    events, events / sum(events) OVER (PARTITION BY entity_id) AS share
FROM totals QUALIFY place <= 3"""

AFFINITY_RECOMMENDATIONS = f"""{_VISITS},
tastes AS (SELECT user_id, category, count(*) AS affinity FROM visits GROUP BY ALL),
items AS (SELECT content_id, category, sum(liked) AS likes, sum(viewed) AS views FROM visits GROUP BY ALL),
scored AS (
    SELECT user_id, content_id, category, affinity * likes / views AS score
    FROM tastes JOIN items USING (category) WHERE likes > 0 AND views > 0
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, content_id)::INT AS place, content_id,
    category, score
FROM scored ANTI JOIN visits USING (user_id, content_id) QUALIFY place <= 5"""

CONTENT_RANK = f"""{_VISITS},
moves AS MATERIALIZED (
    SELECT lag(content_id) OVER (PARTITION BY user_id ORDER BY event_time, arrival_seq) AS source, content_id AS target
    FROM visits QUALIFY source <> target
),
items AS MATERIALIZED (
    SELECT content_id, (SELECT count(*) FROM moves WHERE target = content_id) AS moves_in,
        (SELECT count(*) FROM moves WHERE source = content_id) AS moves_out
    FROM (SELECT DISTINCT content_id FROM visits)
),
rank_0 AS (SELECT *, 1 / count(*) OVER () AS score FROM items) {"".join(map(_pagerank_step, range(20)))}
SELECT * FROM rank_20"""

INFER_UNKNOWN_CATEGORIES = f"""{_VISITS},
counted AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS user_events,
        count(*) OVER (PARTITION BY content_id) AS item_events
    FROM visits
),
known AS (SELECT DISTINCT content_id, category, 1::DOUBLE AS score FROM counted WHERE category <> 'Unknown'),
items_0 AS (SELECT * FROM known WHERE false) {"".join(map(_propagation_step, range(5)))}
SELECT * FROM items_5"""

SERVING_SKEW_MODEL = f"""{STORED_INPUTS},
hours AS (
    SELECT user_id, window_end, avg(click) AS batch_rate, avg(click) FILTER (NOT missed) AS streamed_rate
    FROM assigned WHERE window_kind = 'user' GROUP BY ALL
),
steps AS (
    SELECT *, lead(batch_rate) OVER along AS next_rate,
        lead(window_end) OVER along <= (SELECT max(event_time) FROM valid_events) - INTERVAL 24 HOUR AS is_past
    FROM hours WINDOW along AS (PARTITION BY user_id ORDER BY window_end)
),
line AS (
    SELECT if(count(DISTINCT batch_rate) = 1, 0, covar_pop(next_rate, batch_rate) / var_pop(batch_rate)) AS slope,
        avg(next_rate) - slope * avg(batch_rate) AS intercept
    FROM steps WHERE is_past
)
SELECT * EXCLUDE (is_past), (SELECT intercept + slope * batch_rate FROM line) AS batch_prediction,
    (SELECT intercept + slope * streamed_rate FROM line) AS streamed_prediction
FROM steps WHERE NOT is_past"""
