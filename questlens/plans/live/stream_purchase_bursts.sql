WITH bought AS (
    SELECT DISTINCT user_id, event_timestamp, event_params FROM valid WHERE event_name = 'purchase'
)
SELECT user_id, flagged_at, min(event_timestamp) AS first_purchase_at, count(*) AS recent_purchases
FROM (SELECT DISTINCT user_id, event_timestamp AS flagged_at FROM bought)
JOIN bought USING (user_id)
WHERE event_timestamp > flagged_at - INTERVAL 60 SECOND AND event_timestamp <= flagged_at
GROUP BY ALL
HAVING recent_purchases >= 4
