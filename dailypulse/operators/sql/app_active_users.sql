SELECT CAST(time AS DATE) AS event_date,
       count(DISTINCT user_id) AS users,
       count(DISTINCT user_id) FILTER (WHERE os = 'Android') AS u_android,
       count(DISTINCT user_id) FILTER (WHERE os = 'iOS') AS u_ios
FROM (SELECT time, user_id, os FROM feed_actions
      UNION ALL
      SELECT time, user_id, os FROM message_actions) t
WHERE CAST(time AS DATE) BETWEEN DATE '$as_of' - 8 AND DATE '$as_of' - 1
GROUP BY 1
ORDER BY 1
