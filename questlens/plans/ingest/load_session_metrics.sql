WITH fed AS (
    SELECT starts_at AS window_start, ends_at AS window_end, event_name, platform, country,
        [
            coalesce(CASE WHEN json_type(doc, field) LIKE '%BIGINT'
                THEN TRY_CAST(doc ->> field AS BIGINT) END, 0)
            FOR field IN ['event_count', 'unique_users', 'unique_sessions']
        ] AS counts,
        counts[1] AS event_count, counts[2] AS unique_users, counts[3] AS unique_sessions,
        arrived_at, topic_partition, topic_offset
    FROM decoded
    WHERE topic = 'metric_feed' AND starts_at IS NOT NULL AND ends_at IS NOT NULL
)
SELECT window_start, window_end, event_name, platform, country,
    event_count, unique_users, unique_sessions
FROM (SELECT * FROM fed UNION ALL BY NAME SELECT * FROM current_metrics)
QUALIFY row_number() OVER (
    PARTITION BY window_start, event_name, platform, country
    ORDER BY arrived_at DESC NULLS LAST, topic_partition DESC, topic_offset DESC
) = 1
