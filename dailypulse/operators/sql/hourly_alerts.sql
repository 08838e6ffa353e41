-- Every hour of the span is looked up by metric, and again on each of the seven days before.
WITH rows AS (
    SELECT date_trunc('hour', time) AS hour, user_id, os, action, false AS sent FROM feed_actions
    UNION ALL
    SELECT date_trunc('hour', time), user_id, os, NULL, user_id IS NOT NULL FROM message_actions
),
bounds AS (SELECT min(hour) AS first_hour, max(hour) AS last_hour FROM rows),
hours AS (
    SELECT unnest(generate_series(first_hour, last_hour, INTERVAL 1 HOUR)) AS hour FROM bounds
),
counted AS (
    SELECT
        h.hour,
        count(*) FILTER (WHERE action = 'view') AS views,
        count(*) FILTER (WHERE action = 'like') AS likes,
        count(*) FILTER (WHERE sent) AS messages,
        count(DISTINCT user_id) AS users,
        count(DISTINCT user_id) FILTER (WHERE os = 'Android') AS u_android,
        count(DISTINCT user_id) FILTER (WHERE os = 'iOS') AS u_ios
    FROM hours h LEFT JOIN rows r ON r.hour = h.hour
    GROUP BY h.hour
),
series AS (
    UNPIVOT counted ON views, likes, messages, users, u_android, u_ios INTO NAME metric VALUE value
),
compared AS (
    SELECT s.hour, s.metric, s.value, min(b.value) AS usual_low, max(b.value) AS usual_high
    FROM series s
    JOIN series b ON b.metric = s.metric AND hour(b.hour) = hour(s.hour)
        AND b.hour < s.hour AND b.hour >= s.hour - INTERVAL 7 DAY
    GROUP BY s.hour, s.metric, s.value
)
SELECT
    hour, metric, value, usual_low, usual_high,
    value < usual_low / 2 OR value > usual_high * 2 AS alert
FROM compared, bounds
WHERE hour >= first_hour + INTERVAL 7 DAY AND (value <> 0 OR usual_high <> 0)
