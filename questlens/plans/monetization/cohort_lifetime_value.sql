WITH periods AS (
    SELECT user_id, min(event_date) AS first_date, unnest([1, 7, 14, 28]) AS horizon_days
    FROM player_days
    GROUP BY user_id
)
SELECT date_trunc('week', first_date)::DATE AS cohort_week, horizon_days,
    count(DISTINCT periods.user_id) AS players,
    count(DISTINCT purchases.user_id) AS payers,
    coalesce(sum(amount), 0)::DECIMAL(18, 4) AS revenue,
    revenue / players AS value_per_player
FROM periods
LEFT JOIN purchases
    ON purchases.user_id = periods.user_id AND event_date < first_date + horizon_days
WHERE first_date + horizon_days - 1 <= (SELECT max(event_date) FROM player_days)
GROUP BY cohort_week, horizon_days
