SELECT window_start, platform,
    count(*) AS events,
    count(DISTINCT user_id) AS true_users,
    count(DISTINCT (event_name, country, user_id)) AS summed_users
FROM history
WHERE is_counted
GROUP BY ALL
