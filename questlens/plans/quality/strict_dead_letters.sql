SELECT topic_partition, topic_offset, arrived_at,
    CASE WHEN is_object THEN coalesce(error_reason, 'invalid_timestamp')
        ELSE 'unparseable' END AS error_reason,
    payload
FROM live
WHERE NOT is_valid
