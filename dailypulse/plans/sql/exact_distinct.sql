SELECT CAST(time AS DATE) AS event_date,
       count(DISTINCT user_id) AS users, count(DISTINCT post_id) AS posts
FROM feed_actions GROUP BY 1
