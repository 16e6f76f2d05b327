WITH top AS (
    SELECT user_id, row_number() OVER (ORDER BY sum(amount) DESC, user_id)::INTEGER AS spender_rank
    FROM purchases
    GROUP BY user_id
    QUALIFY spender_rank <= 10
),
days AS (
    SELECT spender_rank, user_id, event_date,
        count(*) AS events,
        count(DISTINCT nullif(session_id, '')) AS sessions,
        coalesce(sum(amount), 0)::DECIMAL(18, 4) AS revenue
    FROM valid
    JOIN top USING (user_id)
    GROUP BY ALL
)
SELECT *,
    (sum(revenue) OVER (PARTITION BY user_id ORDER BY event_date))::DECIMAL(18, 4)
        AS running_revenue
FROM days
