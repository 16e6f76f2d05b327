SELECT user_id,
    min(event_timestamp) AS first_seen_at,
    max(event_timestamp) AS last_seen_at,
    count(*) AS events,
    last(username ORDER BY event_timestamp, username) FILTER (username <> '') AS username,
    last(platform ORDER BY event_timestamp, platform) AS platform,
    last(country ORDER BY event_timestamp, country) FILTER (country <> '') AS country,
    last(game_version ORDER BY event_timestamp, game_version) FILTER (game_version <> '')
        AS game_version,
    last(level ORDER BY event_timestamp, level) FILTER (level IS NOT NULL) AS level
FROM valid
GROUP BY user_id
