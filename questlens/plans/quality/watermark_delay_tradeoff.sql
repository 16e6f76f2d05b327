SELECT delay_seconds,
    (SELECT count(*) FROM live_progress) AS events,
    count(window_end) AS late_events,
    late_events / (SELECT nullif(count(*), 0) FROM live_progress) AS late_share,
    count(DISTINCT window_end) AS affected_minutes
FROM unnest([0, 5, 30, 60, 300, 3600, 86400]) AS delays(delay_seconds)
LEFT JOIN live_progress ON window_end <= latest_before - to_seconds(delay_seconds)
GROUP BY delay_seconds
