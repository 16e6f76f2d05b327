WITH instants AS (
    SELECT user_id, platform, event_timestamp, max(game_version) AS game_version
    FROM valid
    WHERE game_version <> ''
    GROUP BY ALL
),
runs AS (
    SELECT *,
        row_number() OVER (PARTITION BY user_id, platform ORDER BY event_timestamp)
        - row_number() OVER (PARTITION BY user_id, platform, game_version ORDER BY event_timestamp)
            AS run
    FROM instants
)
SELECT user_id, platform, game_version,
    min(event_timestamp) AS valid_from,
    max(event_timestamp) AS last_seen_at,
    lead(valid_from) OVER (PARTITION BY user_id, platform ORDER BY valid_from) AS valid_to
FROM runs
GROUP BY user_id, platform, game_version, run
