SELECT date_trunc('second', event_timestamp) AS event_timestamp, event_date, event_name, user_id,
    coalesce(username, '') AS username,
    coalesce(session_id, '') AS session_id,
    coalesce(platform, '') AS platform,
    coalesce(country, '') AS country,
    coalesce(game_version, '') AS game_version,
    coalesce(level, 0) & 65535 AS level,
    coalesce(device_model, '') AS device_model,
    coalesce(event_params, '') AS event_params
FROM all_events
WHERE topic = 'raw_event_feed'
    AND event_timestamp IS NOT NULL AND user_id <> '' AND event_name <> ''
