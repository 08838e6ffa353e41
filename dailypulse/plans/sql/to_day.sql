SELECT time, CAST(time AS DATE) AS event_date FROM feed_actions
