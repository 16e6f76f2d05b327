SELECT country,
    row_number() OVER (PARTITION BY country ORDER BY revenue DESC, item_id)::INTEGER AS item_rank,
    item_id, revenue, bought AS purchases, buyers
FROM (
    SELECT coalesce(country, '') AS country, item_id, sum(amount)::DECIMAL(18, 4) AS revenue,
        count(*) AS bought, count(DISTINCT user_id) AS buyers
    FROM purchases
    WHERE item_id IS NOT NULL
    GROUP BY ALL
)
QUALIFY item_rank <= 3
