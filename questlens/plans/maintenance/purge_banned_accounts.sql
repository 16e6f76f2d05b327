WITH banned AS (
    SELECT user_id
    FROM account_reviews
    WHERE verdict IN ('bot', 'human') AND user_id IS NOT NULL
    GROUP BY user_id
    HAVING arg_max(verdict, review_id) = 'bot'
),
counted AS (SELECT *, user_id NOT IN (FROM banned) AS stays FROM history WHERE is_counted),
stored AS (
    SELECT 'raw_events' AS table_name, event_date::VARCHAR AS label,
        1 AS events, stays::INTEGER AS events_left, stays::INTEGER AS users_left
    FROM counted
    WHERE is_valid
    UNION ALL
    SELECT 'session_metrics', event_date::VARCHAR,
        count(*), count(*) FILTER (stays), count(DISTINCT user_id) FILTER (stays)
    FROM counted
    GROUP BY event_date, window_start, event_name, platform, country
    UNION ALL
    SELECT 'player_revenue', coalesce(country, ''),
        count(*), count(*) FILTER (stays), count(DISTINCT user_id) FILTER (stays)
    FROM counted
    WHERE amount IS NOT NULL
    GROUP BY coalesce(country, ''), user_id, platform
)
SELECT table_name, label,
    count(*) AS rows_before,
    count(*) FILTER (events_left > 0) AS rows_after,
    sum(events)::BIGINT AS events_before,
    sum(events_left)::BIGINT AS events_after,
    sum(users_left)::BIGINT AS summed_users_after
FROM stored
GROUP BY table_name, label
