"""Common table expressions (CTEs) shared by the reference SQL for the Spark queries.

The SQL runs on DuckDB, over views named after the logs. It is kept as simple as possible and omits the scalability
optimizations of the Spark versions, so that it serves as an independent check. Timestamps are timezone-naive UTC.
"""

EVENTS = """
valid_events AS (
    SELECT * REPLACE (arrived_at AT TIME ZONE 'UTC' AS arrived_at, event_time AT TIME ZONE 'UTC' AS event_time)
    FROM user_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL
)"""

CHANGELOG = """
changelog AS (SELECT * FROM content_metadata WHERE content_id IS NOT NULL)"""

RECORDS = """
all_records AS (
    SELECT * REPLACE (arrived_at AT TIME ZONE 'UTC' AS arrived_at, computed_at AT TIME ZONE 'UTC' AS computed_at)
    FROM feature_records
),
records AS (SELECT * FROM all_records WHERE entity_id <> '' AND feature_name <> ''),
store AS (SELECT * FROM records QUALIFY arrival_seq = max(arrival_seq) OVER (PARTITION BY entity_id, feature_name))"""

CATALOGUE = """
catalogue AS (SELECT * FROM changelog QUALIFY arrival_seq = max(arrival_seq) OVER (PARTITION BY content_id))"""

# Enrich each event with its metadata as of arrival, its counters and its frontier (the maximum event time of earlier
# arrivals), then explode it into one row per window.
WINDOWS = """
enriched AS (
    SELECT e.*, m.arrival_seq AS metadata_seq, m.category AS listed_category,
        coalesce(m.category, 'Unknown') AS category, coalesce(m.creator_id, 'Unknown') AS creator_id,
        coalesce(lower(event_type) = 'click', false)::INT AS click,
        coalesce(lower(event_type) = 'view', false)::INT AS viewed,
        coalesce(lower(event_type) IN ('like', 'share'), false)::INT AS liked,
        coalesce(dwell_time_ms, 0) AS dwell,
        date_trunc('hour', event_time) + INTERVAL 1 HOUR AS hour_end,
        max(event_time) OVER (ORDER BY e.arrival_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS frontier
    FROM valid_events e ASOF LEFT JOIN changelog m ON e.content_id = m.content_id AND e.arrival_seq >= m.arrival_seq
),
assigned AS (
    SELECT *, coalesce(frontier >= window_end + INTERVAL 30 SECOND, false) AS missed,
        (SELECT max(event_time) FROM valid_events) >= window_end + INTERVAL 30 SECOND AS closed
    FROM (
        SELECT *, 'user' AS window_kind, user_id AS entity_id, hour_end AS window_end FROM enriched
        UNION ALL
        SELECT *, 'content', content_id, time_bucket(INTERVAL 5 MINUTE, event_time) + to_minutes(unnest([5, 10, 15]))
        FROM enriched WHERE content_id IS NOT NULL
    )
)"""

STORED_INPUTS = f"WITH {EVENTS}, {CHANGELOG}, {CATALOGUE}, {WINDOWS}"

ENGAGEMENT = "coalesce(sum(liked) / nullif(sum(viewed), 0), 0)"
USER_RATES = (
    "sum(click) / count(*) AS click_rate, sum(dwell) / count(*) AS avg_dwell_time"
)


def features_where(condition: str) -> str:
    """Build SQL that computes all four features from the rows of `assigned` matching `condition`."""
    from_clause = f"FROM assigned WHERE ({condition}) AND window_kind"
    by_window = "GROUP BY entity_id, window_end"
    return f"""
SELECT entity_id, 'click_rate' AS feature_name, window_end AS computed_at, sum(click) / count(*) AS value_double,
    NULL::VARCHAR AS value_json {from_clause} = 'user' {by_window}
UNION ALL SELECT entity_id, 'avg_dwell_time', window_end, sum(dwell) / count(*), NULL {from_clause} = 'user' {by_window}
UNION ALL SELECT entity_id, 'category_affinity_score', window_end, NULL, to_json(histogram(category))::VARCHAR
    {from_clause} = 'user' {by_window}
UNION ALL SELECT entity_id, 'engagement_rate', window_end, {ENGAGEMENT}, NULL {from_clause} = 'content' {by_window}"""


def _parsed_messages(table: str) -> str:
    """Build a subquery that adds `body` to a message log: the payload if it is a JSON object, otherwise NULL."""
    return f"""(
    SELECT * REPLACE (arrived_at AT TIME ZONE 'UTC' AS arrived_at),
        CASE WHEN json_type(try_cast(payload AS JSON)) = 'OBJECT' THEN payload END AS body
    FROM {table})"""


def _parse_timestamp(expr: str) -> str:
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,9})?(Z|[+-]\d\d:\d\d)"
    parsed = f"try_cast({expr} AS TIMESTAMPTZ) AT TIME ZONE 'UTC'"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN date_trunc('millisecond', {parsed}) END"


def _any_nested(*fields: str) -> str:
    return " OR ".join(
        f"json_type(body, '{name}') IN ('OBJECT', 'ARRAY')" for name in fields
    )


def _string_field(field: str) -> str:
    return (
        f"CASE WHEN json_type(body, '{field}') = 'VARCHAR' THEN body ->> '{field}' END"
    )


def _integer_field(field: str) -> str:
    return f"CASE WHEN json_type(body, '{field}') LIKE '%BIGINT' THEN try_cast(body ->> '{field}' AS BIGINT) END"


EVENT_MESSAGES = f"""
sent_events AS (
    SELECT arrival_seq, arrived_at, body ->> 'user_id' AS user_id, body ->> 'content_id' AS content_id,
        body ->> 'event_type' AS event_type,
        try_cast(trunc(try_cast(body ->> 'dwell_time_ms' AS DOUBLE)) AS INT) AS dwell_time_ms,
        {_parse_timestamp("body ->> 'timestamp'")} AS sent_at,
        coalesce(sent_at, date_trunc('millisecond', arrived_at)) AS event_time,
        sent_at IS NULL AS time_is_fallback,
        CASE WHEN body IS NULL THEN 'malformed'
            WHEN user_id IS NULL OR (body ->> 'timestamp') IS NULL THEN 'missing_field'
            WHEN {_any_nested("user_id", "content_id", "event_type", "timestamp")} THEN 'bad_field'
            WHEN (body ->> 'dwell_time_ms') IS NOT NULL AND dwell_time_ms IS NULL THEN 'bad_field'
            ELSE 'accepted' END AS outcome
    FROM {_parsed_messages("event_messages")}
)"""

METADATA_MESSAGES = f"""
sent_metadata AS (
    SELECT arrival_seq, arrived_at, body ->> 'content_id' AS content_id, body ->> 'category' AS category,
        body ->> 'creator_id' AS creator_id, body ->> 'publish_timestamp' AS publish_timestamp,
        CASE WHEN body IS NULL THEN 'malformed'
            WHEN content_id IS NULL THEN 'missing_field'
            WHEN {_any_nested("content_id", "category", "creator_id", "publish_timestamp")} THEN 'bad_field'
            ELSE 'accepted' END AS outcome
    FROM {_parsed_messages("metadata_messages")}
)"""

FEATURE_MESSAGES = f"""
sent_features AS (
    SELECT arrival_seq, arrived_at, {_string_field("entity_id")} AS entity_id, {_string_field("feature_name")} AS feature_name,
        {_string_field("computed_at")} AS computed_at_text, {_parse_timestamp("computed_at_text")} AS computed_at,
        body -> 'feature_value' AS sent_value, json_type(sent_value) AS kind,
        CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast(sent_value AS DOUBLE) END AS value_double,
        CASE WHEN kind = 'OBJECT'
                THEN to_json(map_from_entries(list_sort(map_entries(try_cast(sent_value AS MAP(VARCHAR, JSON))))))
            WHEN kind IN ('VARCHAR', 'BOOLEAN', 'ARRAY') THEN sent_value END::VARCHAR AS value_json,
        coalesce(entity_id <> '' AND feature_name <> '', false) AS is_valid
    FROM {_parsed_messages("feature_messages")}
)"""

METRIC_MESSAGES = f"""
sent_metrics AS (
    SELECT arrival_seq, arrived_at, body IS NOT NULL AS is_valid, {_integer_field("late_events_dropped")} AS late,
        {_integer_field("current_watermark")} AS mark, {_integer_field("wall_clock_time")} AS clock,
        CASE WHEN clock <> 0 AND mark NOT IN (0, -9223372036854775808)
            THEN greatest(0, clock::HUGEINT - mark) / 1000 END AS lag_seconds
    FROM {_parsed_messages("metric_messages")}
)"""


def streamed_inputs_where(condition: str = "true") -> str:
    """Build CTEs like `STORED_INPUTS`, but decoded from the raw logs, with events filtered by `condition`."""
    return f"""WITH {EVENT_MESSAGES}, {METADATA_MESSAGES},
valid_events AS (SELECT * FROM sent_events WHERE outcome = 'accepted' AND ({condition})),
changelog AS (SELECT * FROM sent_metadata WHERE outcome = 'accepted'), {WINDOWS}"""


# Like `streamed_inputs_where`, but for partitioned topics. After each delivery, an item's category comes from its
# update with the highest offset so far.
DELIVERED_INPUTS = f"""WITH
event_messages AS (SELECT delivery_seq AS arrival_seq, delivered_at AS arrived_at, payload FROM event_deliveries),
metadata_messages AS (SELECT delivery_seq AS arrival_seq, delivered_at AS arrived_at, * FROM metadata_deliveries),
{EVENT_MESSAGES}, {METADATA_MESSAGES},
valid_events AS (SELECT * FROM sent_events WHERE outcome = 'accepted'),
changelog AS (
    SELECT arrival_seq, content_id,
        (max((log_offset, arrival_seq, category)) OVER (PARTITION BY content_id ORDER BY arrival_seq))[3] AS category,
        creator_id
    FROM sent_metadata JOIN metadata_messages USING (arrival_seq) WHERE outcome = 'accepted'
), {WINDOWS}"""
