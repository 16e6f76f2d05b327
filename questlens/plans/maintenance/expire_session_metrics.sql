SELECT CASE WHEN window_start < TIMESTAMP '2026-01-01' THEN 'day' ELSE 'minute' END AS grain,
    CASE WHEN window_start < TIMESTAMP '2026-01-01'
        THEN window_start::DATE::TIMESTAMP ELSE window_start END AS period_start,
    event_name, platform, country,
    count(*) AS minutes,
    sum(event_count)::BIGINT AS event_count,
    max(unique_users) AS peak_users,
    max(unique_sessions) AS peak_sessions
FROM current_metrics
GROUP BY ALL
