SELECT DISTINCT CAST(time AS DATE) AS event_date, user_id, os
FROM (SELECT time, user_id, os FROM feed_actions
      UNION ALL
      SELECT time, user_id, os FROM message_actions) t
WHERE user_id IS NOT NULL
