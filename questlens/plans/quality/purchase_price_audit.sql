SELECT event_date,
    CASE WHEN revenue_usd IS NULL THEN 'no_value'
        WHEN readable_amount IS NULL THEN 'not_numeric'
        WHEN (params ->> 'currency') IS DISTINCT FROM 'USD' THEN 'other_currency'
        WHEN price_usd IS NULL THEN 'unknown_item'
        WHEN readable_amount < price_usd THEN 'below_price'
        WHEN readable_amount > price_usd THEN 'above_price'
        ELSE 'ok' END AS verdict,
    count(*) AS events,
    coalesce(sum(readable_amount), 0)::DECIMAL(18, 4) AS booked_usd,
    coalesce(sum(price_usd), 0)::DECIMAL(18, 4) AS list_usd
FROM valid
LEFT JOIN shop_catalog USING (item_id)
WHERE event_name = 'purchase'
GROUP BY ALL
