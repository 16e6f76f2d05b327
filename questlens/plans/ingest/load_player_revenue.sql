SELECT user_id, coalesce(min(nullif(username, '')), '') AS username, country, platform,
    sum(total_revenue_usd)::DECIMAL(18, 4) AS total_revenue_usd,
    sum(purchase_count)::BIGINT AS purchase_count
FROM (SELECT * FROM stored_revenue UNION ALL BY NAME SELECT * FROM fed_purchases)
GROUP BY user_id, country, platform
