WITH play AS (
    SELECT event_date, coalesce(country, '') AS place,
        count(*) AS events, count(DISTINCT user_id) AS players, sum(amount) AS revenue
    FROM live
    WHERE is_valid
    GROUP BY ALL
),
peaks AS (
    SELECT window_start::DATE AS event_date, place, max(events) AS peak
    FROM (
        SELECT window_start, coalesce(country, '') AS place, sum(event_count) AS events
        FROM closed_minutes
        GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT event_date, place AS country, events, players,
    coalesce(peak, 0)::BIGINT AS peak_minute_events,
    coalesce(sum(revenue) OVER (PARTITION BY place), 0)::DECIMAL(18, 4) AS country_revenue
FROM play
LEFT JOIN peaks USING (event_date, place)
