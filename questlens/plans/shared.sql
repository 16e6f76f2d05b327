WITH captured AS NOT MATERIALIZED (
    SELECT 'event_messages' AS topic, * FROM event_messages
    UNION ALL SELECT 'raw_event_feed', * FROM raw_event_feed
    UNION ALL SELECT 'metric_feed', * FROM metric_feed
    UNION ALL SELECT 'purchase_feed', * FROM purchase_feed
    UNION ALL SELECT 'dead_letter_feed', * FROM dead_letter_feed
),
-- doc is the payload if that is a JSON object.
parsed AS NOT MATERIALIZED (
    SELECT *,
        CASE WHEN json_type(TRY_CAST(payload AS JSON)) = 'OBJECT' THEN payload END AS doc,
        '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{3})?' AS wire_time
    FROM captured
),
decoded AS NOT MATERIALIZED (
    SELECT topic, topic_partition, topic_offset, payload, doc,
        make_timestamp(epoch_us(arrived_at)) AS arrived_at,
        doc IS NOT NULL AS is_object,
        CASE WHEN regexp_full_match(doc ->> 'event_timestamp', wire_time)
            THEN TRY_CAST(doc ->> 'event_timestamp' AS TIMESTAMP) END AS event_timestamp,
        CASE WHEN regexp_full_match(doc ->> 'window_start', wire_time)
            THEN TRY_CAST(doc ->> 'window_start' AS TIMESTAMP) END AS starts_at,
        CASE WHEN regexp_full_match(doc ->> 'window_end', wire_time)
            THEN TRY_CAST(doc ->> 'window_end' AS TIMESTAMP) END AS ends_at,
        CASE WHEN regexp_full_match(doc ->> 'received_at', wire_time)
            THEN TRY_CAST(doc ->> 'received_at' AS TIMESTAMP) END AS received_at,
        doc ->> 'user_id' AS user_id,
        doc ->> 'username' AS username,
        doc ->> 'session_id' AS session_id,
        doc ->> 'platform' AS platform,
        doc ->> 'country' AS country,
        doc ->> 'game_version' AS game_version,
        CASE WHEN json_type(doc, 'level') LIKE '%BIGINT'
            THEN TRY_CAST(doc ->> 'level' AS INTEGER) END AS level,
        doc ->> 'event_name' AS event_name,
        doc ->> 'device_model' AS device_model,
        doc ->> 'event_params' AS event_params
    FROM parsed
),
all_events AS NOT MATERIALIZED (
    SELECT *,
        CASE WHEN json_type(TRY_CAST(event_params AS JSON)) = 'OBJECT'
            THEN event_params END AS params,
        coalesce(user_id <> '' AND platform <> ''
            AND event_timestamp > TIMESTAMP '2020-01-01', false) AS is_counted,
        coalesce(is_counted AND event_name <> '', false) AS is_valid,
        CASE
            WHEN coalesce(user_id, '') = '' THEN 'missing_user_id'
            WHEN coalesce(event_name, '') = '' THEN 'missing_event_name'
            WHEN coalesce(platform, '') = '' THEN 'missing_platform'
            WHEN event_timestamp <= TIMESTAMP '2020-01-01' THEN 'invalid_timestamp'
        END AS error_reason,
        event_timestamp::DATE AS event_date,
        date_trunc('minute', event_timestamp) AS window_start,
        window_start + INTERVAL 1 MINUTE AS window_end
    FROM (
        SELECT * FROM decoded
        UNION ALL BY NAME
        SELECT 'history' AS topic, * REPLACE (
            make_timestamp(epoch_us(event_timestamp)) AS event_timestamp,
            make_timestamp(epoch_us(arrived_at)) AS arrived_at
        )
        FROM game_events
    )
),
-- amount is null for everything that is not a purchase.
priced AS NOT MATERIALIZED (
    SELECT *,
        CASE WHEN regexp_full_match(revenue_usd, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN TRY_CAST(revenue_usd AS DECIMAL(18, 4)) END AS readable_amount,
        CASE WHEN topic = 'purchase_feed'
                OR (is_valid AND event_name = 'purchase' AND revenue_usd IS NOT NULL)
            THEN coalesce(readable_amount, 0) END AS amount
    FROM (
        SELECT *,
            CASE WHEN topic = 'purchase_feed' THEN doc ->> 'revenue_usd'
                WHEN json_type(params, 'value') NOT IN ('OBJECT', 'ARRAY')
                THEN params ->> 'value' END AS revenue_usd,
            CASE WHEN json_type(params, 'item_id') NOT IN ('OBJECT', 'ARRAY')
                THEN params ->> 'item_id' END AS item_id
        FROM all_events
    )
),
history AS NOT MATERIALIZED (SELECT * FROM priced WHERE topic = 'history'),
valid AS NOT MATERIALIZED (SELECT * FROM history WHERE is_valid),
purchases AS NOT MATERIALIZED (SELECT * FROM valid WHERE amount IS NOT NULL),
player_days AS (SELECT DISTINCT user_id, event_date FROM valid),
stage_events AS (
    SELECT user_id, event_name,
        TRY_CAST(params ->> 'level_number' AS INTEGER) AS level_number,
        params ->> 'difficulty' AS difficulty
    FROM valid
    WHERE event_name IN ('level_start', 'level_complete')
        AND json_type(params, 'level_number') LIKE '%BIGINT' AND level_number IS NOT NULL
        AND json_type(params, 'difficulty') = 'VARCHAR'
),
live AS NOT MATERIALIZED (SELECT * FROM priced WHERE topic = 'event_messages'),
live_minutes AS (
    SELECT window_start, window_end, event_name, platform, country,
        count(*) AS event_count,
        count(DISTINCT user_id) AS unique_users,
        count(DISTINCT session_id) AS unique_sessions
    FROM live
    WHERE is_counted
    GROUP BY ALL
),
closed_minutes AS (
    SELECT * FROM live_minutes
    WHERE window_end <= (SELECT max(event_timestamp) - INTERVAL 5 SECOND FROM live WHERE is_counted)
),
live_progress AS (
    SELECT *, max(event_timestamp) OVER (
        PARTITION BY topic_partition ORDER BY topic_offset
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS latest_before
    FROM live
    WHERE is_counted
),
fed_purchases AS (
    SELECT event_date, user_id, username,
        coalesce(country, '') AS country,
        coalesce(platform, '') AS platform,
        amount AS total_revenue_usd,
        1 AS purchase_count
    FROM priced
    WHERE topic = 'purchase_feed' AND user_id <> ''
),
current_metrics AS (
    SELECT * REPLACE (
        make_timestamp(epoch_us(window_start)) AS window_start,
        make_timestamp(epoch_us(window_end)) AS window_end
    )
    FROM stored_metrics
    QUALIFY insert_id
        = max(insert_id) OVER (PARTITION BY window_start, event_name, platform, country)
)
