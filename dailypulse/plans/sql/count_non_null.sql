SELECT CAST(time AS DATE) AS event_date, count(user_id) AS messages FROM message_actions GROUP BY 1
