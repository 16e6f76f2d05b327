WITH counted AS (
    SELECT *, arrived_at < TIMESTAMP '2026-03-17 00:00:30' AS in_first_run
    FROM live
    WHERE is_counted
),
closed AS (
    SELECT *, in_first_run OR coalesce(window_end > (
        SELECT max(event_timestamp) - INTERVAL 5 SECOND FROM counted WHERE in_first_run
    ), true) AS in_time
    FROM counted
    WHERE window_end <= (SELECT max(event_timestamp) - INTERVAL 5 SECOND FROM counted)
)
SELECT window_start, event_name, platform, country,
    count(*) FILTER (NOT in_time) AS missing_events,
    count(DISTINCT user_id) - count(DISTINCT user_id) FILTER (in_time) AS missing_users,
    count(DISTINCT session_id) - count(DISTINCT session_id) FILTER (in_time) AS missing_sessions
FROM closed
WHERE window_start <= (SELECT max(window_start) FROM closed WHERE in_time)
GROUP BY window_start, event_name, platform, country
HAVING missing_events > 0
