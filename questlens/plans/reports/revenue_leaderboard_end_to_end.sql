WITH totals AS (
    SELECT user_id, coalesce(min(nullif(username, '')), '') AS username,
        sum(amount) AS total, count(*) AS bought
    FROM live
    WHERE amount IS NOT NULL
    GROUP BY coalesce(country, ''), user_id, platform
)
SELECT user_id, username, sum(total)::DECIMAL(18, 4) AS revenue, sum(bought)::BIGINT AS purchases
FROM totals
GROUP BY ALL
ORDER BY revenue DESC, user_id, username
LIMIT 10
