WITH sessions AS (
    SELECT session_id,
        CASE WHEN count(DISTINCT user_id) = 1 THEN min(user_id) END AS only_user,
        CASE WHEN count(DISTINCT platform) = 1 THEN min(platform) END AS only_platform
    FROM valid
    GROUP BY session_id
),
filled AS (
    SELECT event_timestamp, arrived_at, session_id, event_name,
        coalesce(nullif(history.user_id, ''), only_user) AS user_id,
        coalesce(nullif(history.platform, ''), only_platform) AS platform,
        coalesce(history.user_id, '') = '' AS filled_user,
        coalesce(history.platform, '') = '' AS filled_platform
    FROM history
    JOIN sessions USING (session_id)
    WHERE event_timestamp > TIMESTAMP '2020-01-01' AND event_name <> '' AND session_id <> ''
)
SELECT * FROM filled
WHERE (filled_user OR filled_platform) AND user_id IS NOT NULL AND platform IS NOT NULL
