WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY event_timestamp, user_id, username, session_id, platform, country,
            game_version, level, event_name, device_model, event_params
    ) > 1 AS is_surplus
    FROM valid
)
SELECT event_date, platform,
    count(*) AS events,
    count(*) FILTER (is_surplus) AS surplus_events,
    count(amount) FILTER (is_surplus) AS surplus_purchases,
    coalesce(sum(amount) FILTER (is_surplus), 0)::DECIMAL(18, 4) AS surplus_revenue
FROM numbered
GROUP BY ALL
