WITH ranked AS (
    SELECT sum(amount) AS total,
        ceil(100 * row_number() OVER (ORDER BY total DESC, user_id) / count(*) OVER ())::INTEGER
            AS top_percent
    FROM purchases
    GROUP BY user_id
)
SELECT top_percent,
    count(*) AS players,
    sum(total)::DECIMAL(18, 4) AS revenue,
    min(total)::DECIMAL(18, 4) AS min_revenue,
    sum(sum(total)) OVER (ORDER BY top_percent) / nullif(sum(sum(total)) OVER (), 0)
        AS cumulative_share
FROM ranked
GROUP BY top_percent
