WITH active AS (
    SELECT DISTINCT user_id, date_trunc('week', event_date)::DATE AS week_start FROM player_days
),
flags AS (
    SELECT user_id, week_start, bool_or(is_now) AS this_week, bool_or(NOT is_now) AS week_before,
        week_start = min(week_start) OVER (PARTITION BY user_id) AS is_new
    FROM (
        SELECT user_id, week_start, true AS is_now FROM active
        UNION ALL SELECT user_id, week_start + 7, false FROM active
    )
    GROUP BY user_id, week_start
)
SELECT week_start,
    count(*) FILTER (this_week) AS active_players,
    count(*) FILTER (is_new) AS new_players,
    count(*) FILTER (this_week AND week_before) AS retained_players,
    count(*) FILTER (this_week AND NOT week_before AND NOT is_new) AS returning_players,
    count(*) FILTER (NOT this_week) AS lapsed_players
FROM flags
WHERE week_start <= (SELECT max(week_start) FROM active)
GROUP BY ALL
