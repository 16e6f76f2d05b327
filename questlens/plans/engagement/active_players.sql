WITH days AS (
    SELECT user_id, event_date AS active_on, min(event_date) OVER (PARTITION BY user_id) AS since
    FROM player_days
)
SELECT event_date,
    count(DISTINCT user_id) FILTER (active_on = event_date) AS dau,
    count(DISTINCT user_id) FILTER (active_on > event_date - 7) AS wau,
    count(DISTINCT user_id) AS mau,
    count(DISTINCT user_id) FILTER (since = event_date) AS new_players,
    dau / mau AS stickiness
FROM (SELECT DISTINCT event_date FROM player_days)
JOIN days ON active_on BETWEEN event_date - 27 AND event_date
GROUP BY event_date
