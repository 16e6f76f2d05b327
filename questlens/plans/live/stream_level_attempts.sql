SELECT user_id, session_id, level,
    max(start.event_timestamp) AS started_at,
    finish.event_timestamp AS completed_at,
    (epoch_us(completed_at) - epoch_us(started_at)) // 1000 AS duration_ms
FROM (SELECT * FROM valid WHERE event_name = 'level_complete' AND session_id <> '') finish
JOIN (SELECT * FROM valid WHERE event_name = 'level_start') start USING (user_id, session_id, level)
WHERE start.event_timestamp
    BETWEEN finish.event_timestamp - INTERVAL 30 MINUTE AND finish.event_timestamp
GROUP BY user_id, session_id, level, finish.event_timestamp
