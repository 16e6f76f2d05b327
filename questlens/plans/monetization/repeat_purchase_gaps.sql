WITH days AS (
    SELECT user_id, sum(amount) AS spent,
        (event_date - lag(event_date) OVER (PARTITION BY user_id ORDER BY event_date))::INTEGER
            AS gap_days
    FROM purchases
    GROUP BY user_id, event_date
)
SELECT gap_days,
    count(*) AS buying_days,
    count(DISTINCT user_id) AS payers,
    sum(spent)::DECIMAL(18, 4) AS revenue
FROM days
GROUP BY gap_days
