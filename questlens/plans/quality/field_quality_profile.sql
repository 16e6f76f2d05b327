WITH cells AS (
    FROM (
        SELECT arrived_at::DATE AS arrival_date, event_timestamp::VARCHAR AS event_timestamp,
            level::VARCHAR AS level, user_id, username, session_id, platform, country,
            game_version, event_name, device_model, event_params
        FROM history
    ) UNPIVOT INCLUDE NULLS (cell FOR field_name IN (COLUMNS(* EXCLUDE (arrival_date))))
)
SELECT arrival_date, field_name,
    count(*) AS row_count,
    count(*) FILTER (cell IS NULL) AS null_count,
    count(*) FILTER (cell = '') AS empty_count,
    count(*) FILTER (cell LIKE ' %' OR cell LIKE '% ') AS padded_count,
    count(DISTINCT cell) AS distinct_count,
    max(length(cell)::INTEGER) FILTER (field_name NOT IN ('event_timestamp', 'level')) AS max_length
FROM cells
GROUP BY ALL
