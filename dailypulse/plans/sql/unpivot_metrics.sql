WITH h AS (
  SELECT CAST(time AS DATE) AS event_date,
         count(*) FILTER (WHERE action = 'like') AS likes,
         count(*) FILTER (WHERE action = 'view') AS views,
         CAST(count(*) FILTER (WHERE action = 'like') AS DOUBLE)
           / nullif(count(*) FILTER (WHERE action = 'view'), 0) AS ctr,
         count(DISTINCT user_id) AS dau_feed,
         count(DISTINCT post_id) AS posts
  FROM feed_actions GROUP BY 1
)
SELECT event_date, 'likes' AS metric, CAST(likes AS DOUBLE) AS value FROM h
UNION ALL SELECT event_date, 'views', CAST(views AS DOUBLE) FROM h
UNION ALL SELECT event_date, 'ctr', ctr FROM h
UNION ALL SELECT event_date, 'dau_feed', CAST(dau_feed AS DOUBLE) FROM h
UNION ALL SELECT event_date, 'posts', CAST(posts AS DOUBLE) FROM h
