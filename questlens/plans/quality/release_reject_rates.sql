WITH releases AS (
    SELECT session_id, [platform, game_version] AS of_session
    FROM history
    WHERE session_id <> '' AND platform <> '' AND game_version <> ''
    QUALIFY row_number() OVER (
        PARTITION BY session_id
        ORDER BY event_timestamp DESC NULLS LAST, platform DESC, game_version DESC
    ) = 1
),
traced AS (
    SELECT nullif(session_id, '') AS session, error_reason,
        CASE WHEN session_id <> '' THEN of_session
            WHEN platform <> '' AND game_version <> '' THEN [platform, game_version] END AS sender
    FROM history
    LEFT JOIN releases USING (session_id)
)
SELECT sender[1] AS platform, sender[2] AS game_version,
    count(DISTINCT session) AS sessions,
    count(DISTINCT session) FILTER (error_reason IS NOT NULL) AS affected_sessions,
    count(*) AS events,
    count(error_reason) AS rejected_events,
    rejected_events / events AS reject_rate
FROM traced
GROUP BY sender
