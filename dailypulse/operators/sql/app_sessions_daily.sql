-- Every row is compared with the user's row before; a pause of more than 30 minutes ends a visit.
WITH rows AS (
    SELECT user_id, time, true AS in_feed FROM feed_actions WHERE user_id IS NOT NULL
    UNION ALL
    SELECT user_id, time, false FROM message_actions WHERE user_id IS NOT NULL
),
opened AS (
    SELECT
        *,
        coalesce(
            time > lag(time) OVER (PARTITION BY user_id ORDER BY time) + INTERVAL 30 MINUTE, true
        ) AS opens
    FROM rows
),
numbered AS (
    SELECT
        *,
        -- Rows of one moment share a sum, whatever their order.
        sum(CAST(opens AS INTEGER)) OVER (
            PARTITION BY user_id ORDER BY time RANGE UNBOUNDED PRECEDING
        ) AS visit
    FROM opened
),
visits AS (
    SELECT
        user_id,
        min(time) AS first_time,
        max(time) AS last_time,
        bool_or(in_feed) AND bool_or(NOT in_feed) AS mixed
    FROM numbered
    GROUP BY user_id, visit
)
SELECT
    CAST(first_time AS DATE) AS event_date,
    count(*) AS sessions,
    count(DISTINCT user_id) AS users,
    count(*) FILTER (WHERE mixed) AS mixed_sessions,
    avg(epoch(last_time) - epoch(first_time)) AS avg_seconds
FROM visits
GROUP BY 1
