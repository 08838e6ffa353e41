SELECT CAST(time AS DATE) AS event_date, user_id, os FROM feed_actions
