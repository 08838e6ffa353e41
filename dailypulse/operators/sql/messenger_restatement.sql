WITH r AS (
  SELECT *, CAST(time AS DATE) AS d,
         ingested_at < CAST(CAST(time AS DATE) + 1 AS TIMESTAMP) + INTERVAL 11 HOUR AS on_time
  FROM message_actions
)
SELECT d AS event_date,
       count(DISTINCT user_id) FILTER (WHERE on_time) AS dau_reported,
       count(DISTINCT user_id) AS dau_final,
       count(user_id) FILTER (WHERE on_time) AS count_reported,
       count(user_id) AS count_final,
       count(*) FILTER (WHERE NOT on_time) AS late_rows
FROM r
GROUP BY d
