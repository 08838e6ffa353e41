SELECT CAST(time AS DATE) AS event_date,
       count(*) FILTER (WHERE action = 'like') AS likes,
       count(*) FILTER (WHERE action = 'view') AS views
FROM feed_actions GROUP BY 1
