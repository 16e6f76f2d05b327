SELECT user_id, session_id,
    min(event_timestamp) AS started_at,
    max(event_timestamp) AS ended_at,
    (epoch_us(ended_at) - epoch_us(started_at)) // 1000 AS duration_ms,
    count(*) AS events,
    count(*) FILTER (event_name = 'level_start') AS levels_started,
    count(*) FILTER (event_name = 'level_complete') AS levels_completed,
    count(*) FILTER (event_name = 'ad_impression') AS ads,
    count(amount) AS purchases,
    coalesce(sum(amount), 0)::DECIMAL(18, 4) AS revenue
FROM valid
WHERE session_id <> ''
GROUP BY user_id, session_id
