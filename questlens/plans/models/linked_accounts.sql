WITH RECURSIVE visits AS (
    SELECT DISTINCT user_id, nullif(session_id, '') AS session_id FROM valid
),
links AS (
    SELECT DISTINCT a.user_id AS account, b.user_id AS other
    FROM visits a JOIN visits b USING (session_id)
),
reached(user_id, account) AS (
    SELECT user_id, user_id FROM visits
    UNION
    SELECT user_id, other FROM reached JOIN links USING (account)
)
SELECT user_id, min(account) AS group_id, count(*) AS group_size
FROM reached
GROUP BY user_id
