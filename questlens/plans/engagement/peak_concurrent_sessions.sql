WITH sessions AS (
    SELECT platform, min(event_timestamp) AS opens, max(event_timestamp) AS closes
    FROM valid
    WHERE session_id <> ''
    GROUP BY user_id, session_id, platform
),
instants AS (
    SELECT opening.platform, instant, opened, count(*) AS open_sessions
    FROM (SELECT platform, opens AS instant, count(*) AS opened FROM sessions GROUP BY ALL) opening
    JOIN sessions ON sessions.platform = opening.platform AND instant BETWEEN opens AND closes
    GROUP BY ALL
)
SELECT instant::DATE AS event_date, platform,
    sum(opened)::BIGINT AS sessions_opened,
    max(open_sessions) AS peak_sessions,
    first(instant ORDER BY open_sessions DESC, instant) AS peak_at
FROM instants
GROUP BY ALL
