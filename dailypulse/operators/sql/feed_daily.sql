SELECT CAST(time AS DATE) AS event_date,
       count(*) FILTER (WHERE action = 'like') AS likes,
       count(*) FILTER (WHERE action = 'view') AS views,
       CAST(count(*) FILTER (WHERE action = 'like') AS DOUBLE)
         / nullif(count(*) FILTER (WHERE action = 'view'), 0) AS ctr,
       count(DISTINCT user_id) AS dau_feed,
       count(DISTINCT post_id) AS posts
FROM feed_actions
WHERE CAST(time AS DATE) BETWEEN DATE '$as_of' - 8 AND DATE '$as_of' - 1
GROUP BY 1
ORDER BY 1
