SELECT coalesce(doc ->> 'error_reason', '') AS error_reason, count(*) AS cnt
FROM decoded
WHERE topic = 'dead_letter_feed' AND is_object
GROUP BY ALL
