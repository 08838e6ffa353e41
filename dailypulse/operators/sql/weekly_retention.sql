-- New pairs have no row in the 29 days before; their users are looked up on later days.
WITH rows AS (
    SELECT CAST(time AS DATE) AS event_date, user_id, source FROM feed_actions
    UNION
    SELECT CAST(time AS DATE), user_id, source FROM message_actions
),
bounds AS (SELECT max(event_date) AS last_date FROM rows),
active AS (SELECT DISTINCT user_id, event_date FROM rows WHERE user_id IS NOT NULL),
new_pairs AS (
    SELECT r.*
    FROM rows r
    WHERE r.user_id IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM rows b
        WHERE b.user_id = r.user_id AND b.source IS NOT DISTINCT FROM r.source
          AND b.event_date BETWEEN r.event_date - 29 AND r.event_date - 1
    )
),
segments AS (
    SELECT DISTINCT event_date, user_id, 'all' AS segment FROM new_pairs
    UNION ALL
    SELECT event_date, user_id, source FROM new_pairs WHERE source IN ('organic', 'ads')
)
SELECT
    s.event_date,
    s.segment,
    count(*) AS new_users,
    CASE WHEN s.event_date + 1 <= any_value(last_date)
         THEN CAST(count(a.user_id) AS DOUBLE) / count(*) END AS retained_1d,
    CASE WHEN s.event_date + 7 <= any_value(last_date)
         THEN CAST(count(b.user_id) AS DOUBLE) / count(*) END AS retained_7d,
    CASE WHEN s.event_date + 28 <= any_value(last_date)
         THEN CAST(count(c.user_id) AS DOUBLE) / count(*) END AS retained_28d
FROM segments s
CROSS JOIN bounds
LEFT JOIN active a ON a.user_id = s.user_id AND a.event_date = s.event_date + 1
LEFT JOIN active b ON b.user_id = s.user_id AND b.event_date = s.event_date + 7
LEFT JOIN active c ON c.user_id = s.user_id AND c.event_date = s.event_date + 28
GROUP BY s.event_date, s.segment
