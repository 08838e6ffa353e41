-- Weeks from Monday; a user is looked up in the week before, in all earlier ones and in the next.
WITH rows AS (
    SELECT CAST(date_trunc('week', time) AS DATE) AS week_start, user_id FROM feed_actions
    UNION
    SELECT CAST(date_trunc('week', time) AS DATE), user_id FROM message_actions
),
weeks AS (SELECT DISTINCT week_start FROM rows),
active AS (SELECT * FROM rows WHERE user_id IS NOT NULL),
firsts AS (SELECT user_id, min(week_start) AS first_week FROM active GROUP BY user_id),
judged AS (
    SELECT
        a.week_start,
        a.week_start = f.first_week AS is_new,
        EXISTS (
            SELECT 1 FROM active b WHERE b.user_id = a.user_id AND b.week_start = a.week_start - 7
        ) AS was_active
    FROM active a
    JOIN firsts f USING (user_id)
),
lost AS (
    SELECT a.week_start + 7 AS week_start, count(*) AS lost_users
    FROM active a
    WHERE NOT EXISTS (
        SELECT 1 FROM active b WHERE b.user_id = a.user_id AND b.week_start = a.week_start + 7
    )
    GROUP BY 1
)
SELECT
    w.week_start,
    count(j.week_start) AS active_users,
    count(*) FILTER (WHERE j.is_new) AS first_time_users,
    count(*) FILTER (WHERE j.was_active) AS retained_users,
    count(*) FILTER (WHERE NOT j.is_new AND NOT j.was_active) AS returned_users,
    coalesce(any_value(l.lost_users), 0) AS lost_users
FROM weeks w
LEFT JOIN judged j ON j.week_start = w.week_start
LEFT JOIN lost l ON l.week_start = w.week_start
GROUP BY w.week_start
