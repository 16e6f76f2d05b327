WITH steps AS (
    SELECT user_id, session_id, event_name, event_timestamp FROM valid WHERE session_id <> ''
),
opened AS (
    SELECT user_id, session_id, min(event_timestamp) AS opened_at
    FROM steps WHERE event_name = 'session_start' GROUP BY ALL
),
started AS (
    SELECT user_id, session_id, min(event_timestamp) AS started_at
    FROM steps NATURAL JOIN opened
    WHERE event_name = 'level_start' AND event_timestamp >= opened_at GROUP BY ALL
),
completed AS (
    SELECT user_id, session_id, min(event_timestamp) AS completed_at
    FROM steps NATURAL JOIN started
    WHERE event_name = 'level_complete' AND event_timestamp >= started_at GROUP BY ALL
),
bought AS (
    SELECT user_id, session_id, min(event_timestamp) AS bought_at
    FROM steps NATURAL JOIN completed
    WHERE event_name = 'purchase' AND event_timestamp >= completed_at GROUP BY ALL
)
SELECT opened_at::DATE AS event_date,
    count(*) AS sessions,
    count(started_at) AS started_level,
    count(completed_at) AS completed_level,
    count(bought_at) AS purchased,
    purchased / sessions AS conversion
FROM opened
NATURAL LEFT JOIN started
NATURAL LEFT JOIN completed
NATURAL LEFT JOIN bought
GROUP BY event_date
