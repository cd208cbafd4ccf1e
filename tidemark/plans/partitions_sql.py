"""DuckDB reference SQL for the queries in `partitions`."""

_DELIVERIES = """
deliveries AS (
    SELECT * REPLACE (sent_at AT TIME ZONE 'UTC' AS sent_at, delivered_at AT TIME ZONE 'UTC' AS delivered_at),
        delivery_seq = min(delivery_seq) OVER (PARTITION BY source, partition_id, log_offset) AS is_first,
        log_offset < max(log_offset) OVER (PARTITION BY source, partition_id ORDER BY delivery_seq) AS is_overtaken
    FROM (
        SELECT 'event_deliveries' AS source, * FROM event_deliveries
        UNION ALL BY NAME SELECT 'metadata_deliveries' AS source, * FROM metadata_deliveries
    )
)"""

PARTITION_MERGE_JOB = f"""WITH {_DELIVERIES}
SELECT source, partition_id, log_offset,
    row_number() OVER (ORDER BY arrived_at, source DESC, partition_id, log_offset) AS arrival_seq,
    arrived_at, message_key, payload
FROM (
    SELECT *, max(sent_at) OVER (PARTITION BY source, partition_id ORDER BY log_offset) AS arrived_at
    FROM deliveries WHERE is_first
)"""

PARTITION_LAG_REPORT = f"""WITH {_DELIVERIES},
timed AS (
    SELECT *, date_trunc('minute', sent_at) AS sent_in, date_trunc('minute', delivered_at) AS delivered_in
    FROM deliveries
),
minutes AS (
    SELECT source, partition_id, sent_in AS minute_start FROM timed WHERE is_first
    UNION SELECT source, partition_id, delivered_in FROM timed
)
SELECT source, partition_id, minute_start, count(*) FILTER (is_first AND sent_in = minute_start) AS sent,
    count(*) FILTER (is_first AND delivered_in = minute_start) AS delivered,
    count(*) FILTER (NOT is_first AND delivered_in = minute_start) AS redelivered,
    count(*) FILTER (is_first AND is_overtaken AND delivered_in = minute_start) AS overtaken,
    max(epoch_us(delivered_at) // 1000 - epoch_us(sent_at) // 1000)
        FILTER (is_first AND delivered_in = minute_start) AS max_wait_ms,
    count(*) FILTER (is_first AND sent_in <= minute_start AND delivered_in > minute_start) AS backlog
FROM minutes JOIN timed USING (source, partition_id)
WHERE minute_start BETWEEN least(sent_in, delivered_in) AND greatest(sent_in, delivered_in)
GROUP BY ALL"""
