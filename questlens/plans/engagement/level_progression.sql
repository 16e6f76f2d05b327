SELECT level_number, difficulty,
    count(*) FILTER (event_name = 'level_start') AS starts,
    count(*) FILTER (event_name = 'level_complete') AS completes,
    count(DISTINCT user_id) FILTER (event_name = 'level_start') AS players_started,
    count(DISTINCT user_id) FILTER (event_name = 'level_complete') AS players_completed,
    count(DISTINCT user_id) FILTER (cleared IS NULL) AS players_stuck,
    completes / nullif(starts, 0) AS completion_rate
FROM stage_events
LEFT JOIN (
    SELECT DISTINCT user_id, level_number, true AS cleared
    FROM stage_events
    WHERE event_name = 'level_complete'
) USING (user_id, level_number)
GROUP BY level_number, difficulty
