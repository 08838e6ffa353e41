SELECT coalesce(f.event_date, m.event_date) AS event_date, dau_feed, dau_mess, messages
FROM (
  SELECT time::DATE AS event_date, count(DISTINCT user_id) AS dau_feed
  FROM feed_actions WHERE time::DATE BETWEEN DATE '$as_of' - 7 AND DATE '$as_of' - 1 GROUP BY ALL
) f FULL JOIN (
  SELECT time::DATE AS event_date, count(DISTINCT user_id) AS dau_mess, count(*) AS messages
  FROM message_actions WHERE time::DATE BETWEEN DATE '$as_of' - 7 AND DATE '$as_of' - 1 GROUP BY ALL
) m ON f.event_date = m.event_date
