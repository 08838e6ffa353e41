WITH feed_h AS (
  SELECT CAST(time AS DATE) AS event_date,
         count(*) FILTER (WHERE action = 'like') AS likes,
         count(*) FILTER (WHERE action = 'view') AS views,
         CAST(count(*) FILTER (WHERE action = 'like') AS DOUBLE)
           / nullif(count(*) FILTER (WHERE action = 'view'), 0) AS ctr,
         count(DISTINCT user_id) AS dau_feed,
         count(DISTINCT post_id) AS posts
  FROM feed_actions GROUP BY 1
), mess_h AS (
  SELECT CAST(time AS DATE) AS event_date,
         count(DISTINCT user_id) AS dau_mess, count(user_id) AS count_mess
  FROM message_actions GROUP BY 1
), act_h AS (
  SELECT CAST(time AS DATE) AS event_date,
         count(DISTINCT user_id) AS users,
         count(DISTINCT user_id) FILTER (WHERE os = 'Android') AS u_android,
         count(DISTINCT user_id) FILTER (WHERE os = 'iOS') AS u_ios
  FROM (SELECT time, user_id, os FROM feed_actions
        UNION ALL SELECT time, user_id, os FROM message_actions) t
  GROUP BY 1
), ev AS (
  SELECT user_id, source, CAST(time AS DATE) AS d
  FROM (SELECT user_id, source, time FROM feed_actions
        UNION ALL SELECT user_id, source, time FROM message_actions) t
  WHERE user_id IS NOT NULL
), runs AS (
  SELECT DISTINCT d AS run_d FROM (
    SELECT CAST(time AS DATE) AS d FROM feed_actions
    UNION ALL SELECT CAST(time AS DATE) FROM message_actions) t
), seen AS (
  SELECT r.run_d, e.user_id, e.source, min(e.d) AS first_d
  FROM runs r JOIN ev e ON e.d BETWEEN r.run_d - 29 AND r.run_d
  GROUP BY r.run_d, e.user_id, e.source
), new AS (
  SELECT run_d, first_d AS event_date,
         count(DISTINCT user_id) AS new_users,
         count(DISTINCT user_id) FILTER (WHERE source = 'organic') AS org_users,
         count(DISTINCT user_id) FILTER (WHERE source = 'ads') AS ads_users
  FROM seen
  WHERE first_d BETWEEN run_d - 7 AND run_d
  GROUP BY run_d, first_d
), daily AS (
  SELECT n.run_d, f.event_date, likes, views, ctr, dau_feed, posts, dau_mess, count_mess,
         users, u_android, u_ios, new_users, org_users, ads_users
  FROM new n
  JOIN feed_h f ON f.event_date = n.event_date
  JOIN mess_h m ON m.event_date = n.event_date
  JOIN act_h a ON a.event_date = n.event_date
)
SELECT event_date, likes, views, ctr, dau_feed, posts, dau_mess, count_mess,
       users, u_android, u_ios, new_users, org_users, ads_users
FROM daily
WHERE event_date = run_d
ORDER BY event_date
