SELECT platform, coalesce(game_version, '') AS game_version,
    count(DISTINCT user_id) AS ad_free_players,
    count(DISTINCT user_id) FILTER (event_name = 'ad_impression') AS affected_players,
    count(*) FILTER (event_name = 'ad_impression') AS ads_shown
FROM valid
JOIN (
    SELECT user_id, min(event_timestamp) AS bought_at
    FROM valid
    WHERE event_name = 'purchase' AND item_id = 'quiet_skies_pass'
    GROUP BY ALL
) USING (user_id)
WHERE event_timestamp > bought_at
GROUP BY ALL
