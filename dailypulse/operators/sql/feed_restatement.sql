WITH r AS (
  SELECT *, CAST(time AS DATE) AS d,
         ingested_at < CAST(CAST(time AS DATE) + 1 AS TIMESTAMP) + INTERVAL 11 HOUR AS on_time
  FROM feed_actions
)
SELECT d AS event_date,
       count(*) FILTER (WHERE action = 'view' AND on_time) AS views_reported,
       count(*) FILTER (WHERE action = 'view') AS views_final,
       count(*) FILTER (WHERE action = 'like' AND on_time) AS likes_reported,
       count(*) FILTER (WHERE action = 'like') AS likes_final,
       count(DISTINCT user_id) FILTER (WHERE on_time) AS dau_reported,
       count(DISTINCT user_id) AS dau_final,
       count(*) FILTER (WHERE NOT on_time) AS late_rows
FROM r
GROUP BY d
