WITH entries AS (
    SELECT topic_partition, topic_offset, arrived_at, entry.key AS field_name,
        arg_max(entry.type, entry.id) AS kind,
        arg_max_null(entry.value ->> '$', entry.id) AS content
    FROM live, json_each(doc) AS entry
    GROUP BY ALL
),
versioned AS (
    SELECT *, max(content) FILTER (field_name = 'game_version' AND kind = 'VARCHAR')
        OVER (PARTITION BY topic_partition, topic_offset) AS game_version
    FROM entries
)
SELECT game_version, field_name,
    CASE WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('BOOLEAN', 'NULL', 'OBJECT', 'ARRAY') THEN lower(kind)
        ELSE 'number' END AS json_type,
    field_name IN (
        'event_timestamp', 'user_id', 'username', 'session_id', 'platform', 'country',
        'game_version', 'level', 'event_name', 'device_model', 'event_params'
    ) AS declared,
    count(*) AS messages,
    min(arrived_at) AS first_arrived_at,
    max(arrived_at) AS last_arrived_at
FROM versioned
GROUP BY ALL
