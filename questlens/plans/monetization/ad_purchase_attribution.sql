SELECT bought.user_id, bought.event_timestamp AS purchased_at, bought.amount,
    count(ad.user_id) AS ads_seen,
    max(ad.event_timestamp) AS last_ad_at
FROM (SELECT user_id, event_timestamp, amount, row_number() OVER () AS number FROM purchases) bought
LEFT JOIN (SELECT * FROM valid WHERE event_name = 'ad_impression') ad
    ON ad.user_id = bought.user_id
    AND ad.event_timestamp
        BETWEEN bought.event_timestamp - INTERVAL 30 MINUTE AND bought.event_timestamp
GROUP BY number, bought.user_id, bought.event_timestamp, bought.amount
