WITH progress AS (
    SELECT job, topic_partition, topic_offset, arrived_at,
        job = 'player_revenue' OR arrived_at < TIMESTAMP '2026-03-17 00:00:30' AS consumed
    FROM live,
        (VALUES ('raw_events'), ('session_metrics'), ('player_revenue'), ('dead_letter')) jobs(job)
)
SELECT job, topic_partition,
    count(*) FILTER (consumed) AS consumed_messages,
    max(topic_offset) FILTER (consumed) AS last_offset,
    max(topic_offset) AS end_offset,
    count(*) FILTER (NOT consumed) AS lag_messages,
    min(arrived_at) FILTER (NOT consumed) AS oldest_waiting_at
FROM progress
GROUP BY job, topic_partition
