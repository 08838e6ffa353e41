WITH act AS (
  SELECT CAST(time AS DATE) AS event_date, count(DISTINCT user_id) AS users
  FROM (SELECT time, user_id FROM feed_actions
        UNION ALL SELECT time, user_id FROM message_actions) t
  GROUP BY 1
), f AS (
  SELECT CAST(time AS DATE) AS event_date, count(DISTINCT user_id) AS dau_feed
  FROM feed_actions GROUP BY 1
), m AS (
  SELECT CAST(time AS DATE) AS event_date, count(DISTINCT user_id) AS dau_mess
  FROM message_actions GROUP BY 1
), daily AS (
  SELECT act.event_date, users, dau_feed, dau_mess
  FROM act LEFT JOIN f USING (event_date) LEFT JOIN m USING (event_date)
)
SELECT c.event_date, c.users, c.dau_feed, c.dau_mess,
       CAST(c.users - p1.users AS DOUBLE) / nullif(p1.users, 0) AS users_dod,
       CAST(c.users - p7.users AS DOUBLE) / nullif(p7.users, 0) AS users_wow,
       CAST(c.dau_feed - p1.dau_feed AS DOUBLE) / nullif(p1.dau_feed, 0) AS dau_feed_dod,
       CAST(c.dau_feed - p7.dau_feed AS DOUBLE) / nullif(p7.dau_feed, 0) AS dau_feed_wow,
       CAST(c.dau_mess - p1.dau_mess AS DOUBLE) / nullif(p1.dau_mess, 0) AS dau_mess_dod,
       CAST(c.dau_mess - p7.dau_mess AS DOUBLE) / nullif(p7.dau_mess, 0) AS dau_mess_wow
FROM daily c
LEFT JOIN daily p1 ON p1.event_date = c.event_date - 1
LEFT JOIN daily p7 ON p7.event_date = c.event_date - 7
