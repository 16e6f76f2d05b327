SELECT from_event, to_event, count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY from_event) AS probability
FROM (
    SELECT event_name AS from_event, lead(event_name) OVER (
        PARTITION BY user_id, session_id ORDER BY event_timestamp, arrived_at, event_name
    ) AS to_event
    FROM valid
    WHERE session_id <> ''
)
GROUP BY from_event, to_event
