SELECT five_minutes AS window_start,
    count(*) AS messages,
    count(*) FILTER (NOT is_valid) AS bad_messages,
    bad_messages / messages AS bad_share,
    bad_messages * 10 > messages AS alert
FROM (SELECT time_bucket(INTERVAL 5 MINUTE, arrived_at) AS five_minutes, is_valid FROM live)
GROUP BY five_minutes
