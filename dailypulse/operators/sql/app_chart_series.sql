WITH daily AS (
  WITH feed AS (
    SELECT CAST(time AS DATE) AS event_date,
           count(*) FILTER (WHERE action = 'like') AS likes,
           count(*) FILTER (WHERE action = 'view') AS views,
           CAST(count(*) FILTER (WHERE action = 'like') AS DOUBLE)
             / nullif(count(*) FILTER (WHERE action = 'view'), 0) AS ctr,
           count(DISTINCT user_id) AS dau_feed,
           count(DISTINCT post_id) AS posts
    FROM feed_actions
    WHERE CAST(time AS DATE) BETWEEN DATE '$as_of' - 8 AND DATE '$as_of' - 1
    GROUP BY 1
  ), mess AS (
    SELECT CAST(time AS DATE) AS event_date,
           count(DISTINCT user_id) AS dau_mess, count(user_id) AS count_mess
    FROM message_actions
    WHERE CAST(time AS DATE) BETWEEN DATE '$as_of' - 8 AND DATE '$as_of' - 1
    GROUP BY 1
  ), act AS (
    SELECT CAST(time AS DATE) AS event_date,
           count(DISTINCT user_id) AS users,
           count(DISTINCT user_id) FILTER (WHERE os = 'Android') AS u_android,
           count(DISTINCT user_id) FILTER (WHERE os = 'iOS') AS u_ios
    FROM (SELECT time, user_id, os FROM feed_actions
          UNION ALL SELECT time, user_id, os FROM message_actions) t
    WHERE CAST(time AS DATE) BETWEEN DATE '$as_of' - 8 AND DATE '$as_of' - 1
    GROUP BY 1
  ), seen AS (
    SELECT user_id, source, min(CAST(time AS DATE)) AS event_date
    FROM (SELECT user_id, source, time FROM feed_actions
          UNION ALL SELECT user_id, source, time FROM message_actions) t
    WHERE user_id IS NOT NULL
      AND CAST(time AS DATE) BETWEEN DATE '$as_of' - 30 AND DATE '$as_of' - 1
    GROUP BY user_id, source
  ), new AS (
    SELECT event_date,
           count(DISTINCT user_id) AS new_users,
           count(DISTINCT user_id) FILTER (WHERE source = 'organic') AS org_users,
           count(DISTINCT user_id) FILTER (WHERE source = 'ads') AS ads_users
    FROM seen
    WHERE event_date BETWEEN DATE '$as_of' - 8 AND DATE '$as_of' - 1
    GROUP BY event_date
  )
  SELECT feed.event_date, likes, views, ctr, dau_feed, posts, dau_mess, count_mess,
         users, u_android, u_ios, new_users, org_users, ads_users
  FROM feed
  JOIN mess USING (event_date)
  JOIN act USING (event_date)
  JOIN new USING (event_date)
)
SELECT event_date, panel, metric, value
FROM (
  SELECT event_date, 'dau' AS panel, 'users' AS metric, CAST(users AS DOUBLE) AS value FROM daily
  UNION ALL SELECT event_date, 'dau', 'u_android', CAST(u_android AS DOUBLE) FROM daily
  UNION ALL SELECT event_date, 'dau', 'u_ios', CAST(u_ios AS DOUBLE) FROM daily
  UNION ALL SELECT event_date, 'new_users', 'new_users', CAST(new_users AS DOUBLE) FROM daily
  UNION ALL SELECT event_date, 'new_users', 'org_users', CAST(org_users AS DOUBLE) FROM daily
  UNION ALL SELECT event_date, 'new_users', 'ads_users', CAST(ads_users AS DOUBLE) FROM daily
) t
