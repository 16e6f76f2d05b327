WITH keys AS (
    SELECT make_timestamp(epoch_us(window_start))::DATE AS window_date, platform,
        count(*) AS inserts,
        count(DISTINCT (event_count, unique_users, unique_sessions)) AS variants,
        sum(event_count) AS inserted_events,
        arg_max(event_count, insert_id) AS last_events
    FROM stored_metrics
    GROUP BY window_start, event_name, platform, country
)
SELECT window_date, platform,
    sum(inserts)::BIGINT AS stored_rows,
    count(*) AS live_rows,
    count(*) FILTER (variants > 1) AS changed_keys,
    sum(inserted_events)::BIGINT AS stored_events,
    sum(last_events)::BIGINT AS live_events,
    stored_events / nullif(live_events, 0) AS overcount_ratio
FROM keys
GROUP BY window_date, platform
