SELECT strftime(event_timestamp, '%Y-%m-%d %H:%M:%S') AS event_timestamp,
    event_name, user_id, session_id, platform, country, game_version, level, event_params
FROM live
WHERE is_valid
