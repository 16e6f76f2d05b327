SELECT event_date,
    row_number() OVER (
        PARTITION BY event_date ORDER BY sum(total_revenue_usd) DESC, user_id
    )::INTEGER AS place,
    user_id,
    sum(total_revenue_usd)::DECIMAL(18, 4) AS revenue,
    count(*) AS purchases
FROM fed_purchases
WHERE event_date IS NOT NULL
GROUP BY event_date, user_id
QUALIFY place <= 10
