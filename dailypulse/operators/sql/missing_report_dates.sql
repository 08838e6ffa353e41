WITH feed_days AS (SELECT CAST(time AS DATE) AS d FROM feed_actions),
app_days AS (SELECT d FROM feed_days UNION ALL SELECT CAST(time AS DATE) FROM message_actions),
candidates AS (
  SELECT 'feed' AS report, CAST(g.d AS DATE) AS report_date
  FROM (SELECT min(d) AS lo, max(d) AS hi FROM feed_days) b,
       LATERAL generate_series(b.lo, b.hi, INTERVAL 1 DAY) AS g(d)
  UNION ALL
  SELECT 'app', CAST(g.d AS DATE)
  FROM (SELECT min(d) AS lo, max(d) AS hi FROM app_days) b,
       LATERAL generate_series(b.lo, b.hi, INTERVAL 1 DAY) AS g(d)
)
SELECT c.report, c.report_date, c.report_date + 1 AS as_of
FROM candidates c
WHERE NOT EXISTS (SELECT 1 FROM report_archive a
                  WHERE a.report = c.report AND a.report_date = c.report_date)
