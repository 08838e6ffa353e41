SELECT user_id, source, min(CAST(time AS DATE)) AS event_date
FROM (SELECT user_id, source, time FROM feed_actions
      UNION ALL
      SELECT user_id, source, time FROM message_actions) t
WHERE user_id IS NOT NULL
  AND CAST(time AS DATE) BETWEEN DATE '$as_of' - 30 AND DATE '$as_of' - 1
GROUP BY user_id, source
