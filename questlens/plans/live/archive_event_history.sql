SELECT event_timestamp, user_id, username, session_id, platform, country, game_version, level,
    event_name, device_model, event_params, arrived_at
FROM live
WHERE is_object
