SELECT CAST(time AS DATE) AS event_date,
       count(DISTINCT user_id) AS dau_mess,
       count(user_id) AS count_mess
FROM message_actions
GROUP BY 1
