WITH counted AS (
    SELECT *, arrived_at < TIMESTAMP '2026-03-17 00:00:30' AS in_first_run
    FROM live
    WHERE is_counted
)
SELECT window_start, window_end, event_name, platform, country,
    count(*) AS event_count,
    count(DISTINCT user_id) AS unique_users,
    count(DISTINCT session_id) AS unique_sessions
FROM counted
WHERE window_end <= (SELECT max(event_timestamp) - INTERVAL 5 SECOND FROM counted)
    AND (in_first_run OR coalesce(window_end > (
        SELECT max(event_timestamp) - INTERVAL 5 SECOND FROM counted WHERE in_first_run
    ), true))
GROUP BY ALL
