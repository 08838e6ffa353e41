SELECT CAST(time AS DATE) AS event_date, user_id, os FROM feed_actions
UNION ALL
SELECT CAST(time AS DATE), user_id, os FROM message_actions
