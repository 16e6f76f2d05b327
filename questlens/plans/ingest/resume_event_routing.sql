SELECT 'raw_events' AS table_name, event_date::VARCHAR AS label, count(*) AS stored_rows
FROM live
WHERE is_valid
GROUP BY event_date
UNION ALL
SELECT 'dead_letter_events', error_reason, count(*)
FROM live
WHERE is_object AND error_reason IS NOT NULL
GROUP BY error_reason
