-- What the dead-letter job publishes, apart from the processing time.
SELECT
    printf('{"user_id":"%s","event_name":"%s","platform":"%s"}',
        coalesce(user_id, ''), coalesce(event_name, ''), coalesce(platform, '')) AS raw_payload,
    error_reason,
    -1::BIGINT AS kafka_offset,
    -1 AS kafka_partition
FROM live
WHERE is_object AND error_reason IS NOT NULL
