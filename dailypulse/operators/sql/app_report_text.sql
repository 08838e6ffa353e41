WITH snap AS (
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
  SELECT c.event_date AS report_date, c.likes, c.views, c.ctr, c.dau_feed, c.posts,
         c.dau_mess, c.count_mess, c.users, c.u_android, c.u_ios,
         c.new_users, c.org_users, c.ads_users,
         CAST(c.users - p1.users AS DOUBLE) / nullif(p1.users, 0) AS users_dod,
         CAST(c.users - p7.users AS DOUBLE) / nullif(p7.users, 0) AS users_wow,
         CAST(c.dau_feed - p1.dau_feed AS DOUBLE) / nullif(p1.dau_feed, 0) AS dau_feed_dod,
         CAST(c.dau_feed - p7.dau_feed AS DOUBLE) / nullif(p7.dau_feed, 0) AS dau_feed_wow,
         CAST(c.dau_mess - p1.dau_mess AS DOUBLE) / nullif(p1.dau_mess, 0) AS dau_mess_dod,
         CAST(c.dau_mess - p7.dau_mess AS DOUBLE) / nullif(p7.dau_mess, 0) AS dau_mess_wow
  FROM daily c
  LEFT JOIN daily p1 ON p1.event_date = c.event_date - 1
  LEFT JOIN daily p7 ON p7.event_date = c.event_date - 7
  WHERE c.event_date = DATE '$as_of' - 1
)
SELECT 'app' AS report, report_date,
       'App report for ' || strftime(report_date, '%Y-%m-%d')
       || chr(10) || 'Active users: ' || users || ', '
         || coalesce(printf('%+.2f%%', users_dod * 100), 'n/a') || ' vs previous day, '
         || coalesce(printf('%+.2f%%', users_wow * 100), 'n/a') || ' vs a week before'
       || chr(10) || 'Android users: ' || u_android
       || chr(10) || 'iOS users: ' || u_ios
       || chr(10) || 'New users: ' || new_users
       || chr(10) || '  from ads: ' || ads_users
       || chr(10) || '  organic: ' || org_users
       || chr(10) || chr(10) || 'Feed'
       || chr(10) || 'Views: ' || views
       || chr(10) || 'Likes: ' || likes
       || chr(10) || 'DAU: ' || dau_feed || ', '
         || coalesce(printf('%+.2f%%', dau_feed_dod * 100), 'n/a') || ' vs previous day, '
         || coalesce(printf('%+.2f%%', dau_feed_wow * 100), 'n/a') || ' vs a week before'
       || chr(10) || 'CTR: ' || coalesce(printf('%.2f%%', ctr * 100), 'n/a')
       || chr(10) || 'Posts: ' || posts
       || chr(10) || chr(10) || 'Messenger'
       || chr(10) || 'DAU: ' || dau_mess || ', '
         || coalesce(printf('%+.2f%%', dau_mess_dod * 100), 'n/a') || ' vs previous day, '
         || coalesce(printf('%+.2f%%', dau_mess_wow * 100), 'n/a') || ' vs a week before'
       || chr(10) || 'Messages: ' || count_mess AS body
FROM snap
