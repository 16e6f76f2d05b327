SELECT error_reason, count(*) AS cnt
FROM live
WHERE is_object AND error_reason IS NOT NULL
GROUP BY ALL
