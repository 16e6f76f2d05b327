SELECT date_trunc('hour', arrived_at) AS arrival_hour, is_object,
    is_valid AS to_raw,
    is_counted AS to_metrics,
    amount IS NOT NULL AS to_revenue,
    is_object AND error_reason IS NOT NULL AS to_dead_letter,
    count(*) AS messages
FROM live
GROUP BY ALL
