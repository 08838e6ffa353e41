WITH days AS (
  SELECT DISTINCT CAST(time AS DATE) AS d FROM (
    SELECT time FROM feed_actions UNION ALL SELECT time FROM message_actions) t
)
SELECT d + 1 AS as_of, d + 1 - 7 AS feed_window_start, d + 1 - 8 AS app_window_start,
       d + 1 - 30 AS lookback_start
FROM days
