WITH gaps AS (
    SELECT user_id, event_name, event_timestamp,
        lag(event_timestamp) OVER (PARTITION BY user_id ORDER BY event_timestamp) AS previous
    FROM valid
),
numbered AS (
    SELECT *, count(*) FILTER (event_timestamp > previous + INTERVAL 30 MINUTE)
        OVER (PARTITION BY user_id ORDER BY event_timestamp) AS number
    FROM gaps
)
SELECT user_id,
    min(event_timestamp) AS started_at,
    max(event_timestamp) AS ended_at,
    count(*) AS events,
    count(*) FILTER (event_name = 'level_complete') AS levels_completed,
    count(*) FILTER (event_name = 'purchase') AS purchase_events
FROM numbered
GROUP BY user_id, number
HAVING ended_at + INTERVAL 30 MINUTE <= (SELECT max(event_timestamp) - INTERVAL 5 SECOND FROM gaps)
