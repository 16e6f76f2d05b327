WITH streaks AS (
    SELECT user_id, count(*)::INTEGER AS days, min(event_date) AS since, max(event_date) AS until
    FROM (
        SELECT *,
            event_date - rank() OVER (PARTITION BY user_id ORDER BY event_date)::INTEGER AS run
        FROM player_days
    )
    GROUP BY user_id, run
)
SELECT user_id,
    sum(days)::INTEGER AS active_days,
    max(days) AS longest_streak,
    first(since ORDER BY days DESC, since) AS longest_start,
    coalesce(max(days) FILTER (until = (SELECT max(until) FROM streaks)), 0) AS current_streak
FROM streaks
GROUP BY user_id
