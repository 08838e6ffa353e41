WITH activity AS (
  FROM feed_actions SELECT time, user_id, os
  UNION ALL
  FROM message_actions SELECT time, user_id, os
), user_days AS (
  SELECT time::DATE AS event_date, user_id, list(os) AS platforms
  FROM activity
  WHERE time >= DATE '$as_of' - 8 AND time < DATE '$as_of'
  GROUP BY ALL
)
SELECT event_date,
       count(user_id) AS users,
       count(user_id) FILTER (list_contains(platforms, 'Android')) AS u_android,
       count(user_id) FILTER (list_contains(platforms, 'iOS')) AS u_ios
FROM user_days
GROUP BY event_date
