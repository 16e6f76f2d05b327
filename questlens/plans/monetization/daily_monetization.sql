SELECT event_date, platform,
    count(DISTINCT user_id) AS active_players,
    count(DISTINCT user_id) FILTER (amount IS NOT NULL) AS payers,
    count(amount) AS purchases,
    coalesce(sum(amount), 0)::DECIMAL(18, 4) AS revenue,
    payers / active_players AS payer_share,
    revenue / active_players AS revenue_per_player,
    revenue / nullif(payers, 0) AS revenue_per_payer
FROM valid
GROUP BY event_date, platform
