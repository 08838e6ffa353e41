SELECT CAST(time AS DATE) AS event_date, count(DISTINCT user_id) AS users
FROM (SELECT time, user_id FROM feed_actions
      UNION ALL SELECT time, user_id FROM message_actions) t
WHERE CAST(time AS DATE) = DATE '$as_of' - 1
GROUP BY 1
