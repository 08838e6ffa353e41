SELECT CAST(time AS DATE) AS event_date, count(*) AS rows FROM feed_actions GROUP BY 1
