SELECT topic_partition, topic_offset, user_id, platform, event_timestamp, window_end,
    latest_before - INTERVAL 5 SECOND AS watermark_at
FROM live_progress
WHERE window_end <= watermark_at
