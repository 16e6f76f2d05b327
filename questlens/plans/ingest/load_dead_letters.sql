SELECT date_trunc('second', coalesce(received_at, arrived_at)) AS received_at,
    coalesce(received_at, arrived_at)::DATE AS received_date,
    coalesce(doc ->> 'raw_payload', '') AS raw_payload,
    coalesce(doc ->> 'error_reason', '') AS error_reason,
    coalesce(CASE WHEN json_type(doc, 'kafka_offset') LIKE '%BIGINT'
        THEN TRY_CAST(doc ->> 'kafka_offset' AS BIGINT) END, 0) AS kafka_offset,
    coalesce(CASE WHEN json_type(doc, 'kafka_partition') LIKE '%BIGINT'
        THEN TRY_CAST(doc ->> 'kafka_partition' AS INTEGER) END, 0) AS kafka_partition
FROM decoded
WHERE topic = 'dead_letter_feed' AND is_object
