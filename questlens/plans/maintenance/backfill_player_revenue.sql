SELECT user_id, coalesce(min(nullif(username, '')), '') AS username,
    coalesce(country, '') AS country, platform,
    sum(amount)::DECIMAL(18, 4) AS total_revenue_usd,
    count(*) AS purchase_count
FROM purchases
GROUP BY ALL
