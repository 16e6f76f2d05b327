WITH last_seen AS (
    SELECT last(level ORDER BY event_timestamp, level) FILTER (level IS NOT NULL) AS level,
        max(event_date) + 7 <= (SELECT max(event_date) FROM player_days) AS has_left
    FROM valid
    GROUP BY user_id
)
SELECT level,
    count(*) AS players,
    count(*) FILTER (has_left) AS quit_players,
    quit_players / players AS quit_share
FROM last_seen
GROUP BY level
