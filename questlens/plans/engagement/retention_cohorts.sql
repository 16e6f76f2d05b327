WITH players AS (
    SELECT min(event_date) AS cohort_date, list(event_date) AS dates,
        unnest([1, 3, 7, 14, 28]) AS day_offset
    FROM player_days
    GROUP BY user_id
)
SELECT cohort_date, day_offset,
    count(*) AS cohort_size,
    count(*) FILTER (list_contains(dates, cohort_date + day_offset)) AS retained,
    retained / cohort_size AS retention
FROM players
WHERE cohort_date + day_offset <= (SELECT max(event_date) FROM player_days)
GROUP BY cohort_date, day_offset
