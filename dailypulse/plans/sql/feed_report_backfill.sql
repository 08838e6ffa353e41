WITH req AS (
  SELECT DISTINCT as_of FROM report_requests
  WHERE report = 'feed' AND as_of IS NOT NULL
), day AS (
  SELECT CAST(time AS DATE) AS report_date,
         count(*) FILTER (WHERE action = 'view') AS views,
         count(*) FILTER (WHERE action = 'like') AS likes,
         count(DISTINCT user_id) AS dau,
         CAST(count(*) FILTER (WHERE action = 'like') AS DOUBLE)
           / nullif(count(*) FILTER (WHERE action = 'view'), 0) AS ctr
  FROM feed_actions GROUP BY 1
)
SELECT req.as_of, day.report_date, views, likes, dau, ctr
FROM req JOIN day ON day.report_date = req.as_of - 1
