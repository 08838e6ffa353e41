WITH kpis AS (
  SELECT CAST(time AS DATE) AS event_date,
         count(*) FILTER (WHERE action = 'like') AS likes,
         count(*) FILTER (WHERE action = 'view') AS views,
         CAST(count(*) FILTER (WHERE action = 'like') AS DOUBLE)
           / nullif(count(*) FILTER (WHERE action = 'view'), 0) AS ctr,
         count(DISTINCT user_id) AS dau
  FROM feed_actions
  WHERE CAST(time AS DATE) BETWEEN DATE '$as_of' - 7 AND DATE '$as_of' - 1
  GROUP BY 1
)
SELECT event_date, metric AS panel, metric, value
FROM (
  SELECT event_date, 'views' AS metric, CAST(views AS DOUBLE) AS value FROM kpis
  UNION ALL SELECT event_date, 'likes', CAST(likes AS DOUBLE) FROM kpis
  UNION ALL SELECT event_date, 'dau', CAST(dau AS DOUBLE) FROM kpis
  UNION ALL SELECT event_date, 'ctr', ctr FROM kpis
) t
