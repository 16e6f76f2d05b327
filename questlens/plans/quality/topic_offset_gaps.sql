SELECT topic, topic_partition,
    topic_offset + 1 AS first_missing,
    lead(topic_offset) OVER by_offset - 1 AS last_missing,
    last_missing - first_missing + 1 AS missing,
    arrived_at AS before_at,
    lead(arrived_at) OVER by_offset AS after_at
FROM decoded
WINDOW by_offset AS (PARTITION BY topic, topic_partition ORDER BY topic_offset)
QUALIFY missing > 0
