-- Each stage is looked up for each newcomer among the rows of their first seven days.
WITH rows AS (
    SELECT user_id, time, source FROM feed_actions
    UNION ALL
    SELECT user_id, time, source FROM message_actions
),
bounds AS (SELECT max(time)::DATE AS last_date FROM rows),
firsts AS (
    SELECT user_id, min(time)::DATE AS d FROM rows WHERE user_id IS NOT NULL GROUP BY user_id
),
segments AS (
    SELECT user_id, 'all' AS segment FROM firsts
    UNION
    SELECT r.user_id, r.source
    FROM rows r JOIN firsts f ON f.user_id = r.user_id AND r.time::DATE = f.d
    WHERE r.source IN ('organic', 'ads')
),
viewed AS (
    SELECT f.user_id, min(time) AS at
    FROM firsts f JOIN feed_actions r ON r.user_id = f.user_id AND r.time::DATE <= f.d + 6
    WHERE action = 'view' GROUP BY f.user_id
),
liked AS (
    SELECT f.user_id, min(time) AS at
    FROM firsts f JOIN viewed v ON v.user_id = f.user_id
    JOIN feed_actions r ON r.user_id = f.user_id AND r.time::DATE <= f.d + 6 AND r.time >= v.at
    WHERE action = 'like' GROUP BY f.user_id
),
wrote AS (
    SELECT f.user_id, m.receiver_id, m.time, f.d
    FROM firsts f JOIN liked l ON l.user_id = f.user_id
    JOIN message_actions m ON m.user_id = f.user_id AND m.time::DATE <= f.d + 6 AND m.time >= l.at
    WHERE m.receiver_id <> m.user_id
),
answered AS (
    SELECT DISTINCT w.user_id
    FROM wrote w JOIN message_actions m ON m.user_id = w.receiver_id AND m.receiver_id = w.user_id
        AND m.time > w.time AND m.time::DATE <= w.d + 6
),
weekly AS (
    SELECT date_trunc('week', f.d)::DATE AS week_start, s.segment, count(*) AS new_users,
        count(v.user_id) AS viewed, count(l.user_id) AS liked,
        count(w.user_id) AS wrote, count(a.user_id) AS answered
    FROM segments s JOIN firsts f ON f.user_id = s.user_id
    LEFT JOIN viewed v ON v.user_id = s.user_id
    LEFT JOIN liked l ON l.user_id = s.user_id
    LEFT JOIN (SELECT DISTINCT user_id FROM wrote) w ON w.user_id = s.user_id
    LEFT JOIN answered a ON a.user_id = s.user_id
    GROUP BY 1, 2
)
SELECT week_start, segment, new_users,
    CASE WHEN week_start + 12 <= last_date THEN viewed END AS viewed,
    CASE WHEN week_start + 12 <= last_date THEN liked END AS liked,
    CASE WHEN week_start + 12 <= last_date THEN wrote END AS wrote,
    CASE WHEN week_start + 12 <= last_date THEN answered END AS answered
FROM weekly, bounds
