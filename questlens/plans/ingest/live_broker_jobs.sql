SELECT 'raw_events_job' AS job, 'processed_raw_events' AS topic, count(*) AS published_messages,
    'raw_events' AS table_name, count(*) AS events
FROM live
WHERE is_valid
UNION ALL
SELECT 'session_metrics_job', 'processed_session_metrics', count(*),
    'session_metrics', coalesce(sum(event_count), 0)::BIGINT
FROM closed_minutes
UNION ALL
SELECT 'player_revenue_job', 'processed_player_revenue', count(amount),
    'player_revenue', count(amount)
FROM live
UNION ALL
SELECT 'dead_letter_job', 'processed_dead_letter', count(error_reason),
    'dead_letter_events', count(error_reason)
FROM live
WHERE is_object
