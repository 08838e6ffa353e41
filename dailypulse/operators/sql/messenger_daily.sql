SELECT CAST(time AS DATE) AS event_date,
       count(DISTINCT user_id) AS dau_mess,
       count(user_id) AS count_mess
FROM message_actions
WHERE CAST(time AS DATE) BETWEEN DATE '$as_of' - 8 AND DATE '$as_of' - 1
GROUP BY 1
ORDER BY 1
