SELECT event_date, platform, game_version, count(*) AS players,
    count(*) / sum(count(*)) OVER (PARTITION BY event_date, platform) AS share
FROM (
    SELECT event_date, platform, game_version
    FROM valid
    WHERE game_version <> ''
    QUALIFY row_number() OVER (
        PARTITION BY user_id, event_date, platform ORDER BY event_timestamp DESC, game_version DESC
    ) = 1
)
GROUP BY event_date, platform, game_version
