SELECT window_start, platform,
    sum(event_count)::BIGINT AS events,
    sum(unique_users)::BIGINT AS users
FROM closed_minutes
GROUP BY ALL
ORDER BY window_start DESC, platform
LIMIT 20
