WITH u AS (
  SELECT CAST(time AS DATE) AS event_date, count(DISTINCT user_id) AS users
  FROM (SELECT time, user_id FROM feed_actions
        UNION ALL SELECT time, user_id FROM message_actions) t
  GROUP BY 1
)
SELECT c.event_date, c.users, CAST(c.users - p.users AS DOUBLE) / nullif(p.users, 0) AS users_dod
FROM u c LEFT JOIN u p ON p.event_date = c.event_date - 1
