SELECT grouping(country, platform, game_version)::INTEGER AS rolled_up,
    country, platform, game_version,
    count(*) AS purchases,
    sum(amount)::DECIMAL(18, 4) AS revenue,
    count(DISTINCT user_id) AS payers
FROM (
    SELECT user_id, amount, platform,
        coalesce(country, '') AS country, coalesce(game_version, '') AS game_version
    FROM purchases
)
GROUP BY CUBE (country, platform, game_version)
HAVING count(*) > 0
