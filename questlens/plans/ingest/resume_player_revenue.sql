SELECT user_id, coalesce(min(nullif(username, '')), '') AS username, country, platform,
    sum(total_revenue_usd)::DECIMAL(18, 4) AS total_revenue_usd,
    count(*) AS purchase_count
FROM fed_purchases
GROUP BY user_id, country, platform
