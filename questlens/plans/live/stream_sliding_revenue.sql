SELECT slide AS window_start, slide + INTERVAL 15 MINUTE AS window_end, platform,
    count(*) AS purchases,
    sum(amount)::DECIMAL(18, 4) AS revenue,
    count(DISTINCT user_id) AS payers
FROM (
    SELECT platform, user_id, amount,
        time_bucket(INTERVAL 5 MINUTE, event_timestamp) - to_minutes(unnest([0, 5, 10])) AS slide
    FROM live
    WHERE amount IS NOT NULL
)
GROUP BY slide, platform
