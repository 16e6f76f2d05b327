SELECT 'raw_events' AS table_name, count(*) AS events FROM live WHERE is_valid
UNION ALL
SELECT 'session_metrics', coalesce(sum(event_count), 0)::BIGINT FROM closed_minutes
UNION ALL
SELECT 'player_revenue', count(amount) FROM live
UNION ALL
SELECT 'dead_letter_events', count(error_reason) FROM live WHERE is_object
