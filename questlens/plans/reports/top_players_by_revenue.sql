SELECT user_id, username,
    sum(total_revenue_usd)::DECIMAL(18, 4) AS revenue,
    sum(purchase_count)::BIGINT AS purchases
FROM stored_revenue
GROUP BY ALL
ORDER BY revenue DESC, user_id, username
LIMIT 10
