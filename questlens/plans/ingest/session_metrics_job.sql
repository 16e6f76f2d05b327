SELECT * REPLACE (window_start::VARCHAR AS window_start, window_end::VARCHAR AS window_end)
FROM closed_minutes
