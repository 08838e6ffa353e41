WITH days AS (
  SELECT DISTINCT CAST(time AS DATE) AS d FROM (
    SELECT time FROM feed_actions UNION ALL SELECT time FROM message_actions) t
)
SELECT d + 1 AS as_of, d AS report_date, d - 1 AS previous_day, d - 7 AS week_before FROM days
