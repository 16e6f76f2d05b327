WITH hourly AS (
    SELECT platform, date_trunc('hour', arrived_at) AS arrival_hour, count(*) AS arrivals
    FROM valid
    GROUP BY ALL
),
hours AS (
    SELECT unnest(generate_series(min(arrival_hour), max(arrival_hour), INTERVAL 1 HOUR))
        AS arrival_hour
    FROM hourly
),
judged AS (
    SELECT platform, arrival_hour,
        coalesce(arrivals, 0) AS events,
        quantile_disc(coalesce(arrivals, 0), 0.5) OVER week_before AS baseline
    FROM (SELECT DISTINCT platform FROM hourly)
    JOIN hours ON true
    LEFT JOIN hourly USING (platform, arrival_hour)
    WINDOW week_before AS (
        PARTITION BY platform, hour(arrival_hour) ORDER BY arrival_hour
        ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
    )
    QUALIFY count(*) OVER week_before = 7
)
SELECT *,
    CASE WHEN events > 3 * baseline + 10 THEN 'spike'
        WHEN baseline > 3 * events + 10 THEN 'drop'
        ELSE 'normal' END AS status
FROM judged
WHERE events > 0 OR baseline > 0
