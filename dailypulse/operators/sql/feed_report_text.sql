WITH s AS (
  SELECT CAST(time AS DATE) AS report_date,
         count(*) FILTER (WHERE action = 'view') AS views,
         count(*) FILTER (WHERE action = 'like') AS likes,
         count(DISTINCT user_id) AS dau,
         CAST(count(*) FILTER (WHERE action = 'like') AS DOUBLE)
           / nullif(count(*) FILTER (WHERE action = 'view'), 0) AS ctr
  FROM feed_actions
  WHERE CAST(time AS DATE) = DATE '$as_of' - 1
  GROUP BY 1
)
SELECT 'feed' AS report, report_date,
       'Feed report for ' || strftime(report_date, '%Y-%m-%d')
       || chr(10) || 'Views: ' || views
       || chr(10) || 'Likes: ' || likes
       || chr(10) || 'DAU: ' || dau
       || chr(10) || 'CTR: ' || coalesce(printf('%.2f%%', ctr * 100), 'n/a') AS body
FROM s
