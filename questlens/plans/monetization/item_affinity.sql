WITH owned AS (
    SELECT user_id, item_id, count(*) OVER (PARTITION BY item_id) AS owners
    FROM valid
    WHERE event_name = 'purchase' AND item_id IS NOT NULL
    GROUP BY user_id, item_id
)
SELECT a.item_id AS item_a, b.item_id AS item_b, a.owners AS owners_a, b.owners AS owners_b,
    count(*) AS owners_both,
    count(*) * (SELECT count(DISTINCT user_id) FROM owned) / (a.owners * b.owners) AS lift
FROM owned a
JOIN owned b ON a.user_id = b.user_id AND a.item_id < b.item_id
GROUP BY a.item_id, b.item_id, a.owners, b.owners
