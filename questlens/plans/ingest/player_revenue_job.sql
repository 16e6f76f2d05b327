SELECT strftime(event_timestamp, '%Y-%m-%d %H:%M:%S') AS event_timestamp,
    user_id, username, country, platform, revenue_usd, item_id
FROM live
WHERE amount IS NOT NULL
