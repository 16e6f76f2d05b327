WITH misdated AS (
    SELECT *, doc ->> 'event_timestamp' AS sent_time,
        CASE WHEN regexp_full_match(sent_time, '\d{13}')
            THEN epoch_ms(TRY_CAST(sent_time AS BIGINT)) END AS from_epoch,
        CASE WHEN regexp_full_match(sent_time, '[\d-]{10}T([01]\d|2[0-3]):\d\d:\d\d(\.\d{3})?Z')
            THEN TRY_CAST(sent_time AS TIMESTAMP) END AS from_iso
    FROM live
    WHERE user_id <> '' AND event_name <> '' AND platform <> '' AND NOT is_valid
)
SELECT topic_partition, topic_offset, user_id, event_name, platform, sent_time,
    CASE WHEN coalesce(from_epoch, from_iso) > TIMESTAMP '2020-01-01'
        THEN coalesce(from_epoch, from_iso) ELSE arrived_at END AS event_timestamp,
    CASE WHEN from_epoch > TIMESTAMP '2020-01-01' THEN 'epoch'
        WHEN from_iso > TIMESTAMP '2020-01-01' THEN 'iso'
        ELSE 'arrival' END AS time_source
FROM misdated
