SELECT CAST(time AS DATE) AS event_date, user_id, os, source,
       count(*) FILTER (WHERE action = 'like') AS likes,
       count(*) FILTER (WHERE action = 'view') AS views,
       count(*) AS feed_rows,
       CAST(0 AS BIGINT) AS message_rows
FROM feed_actions
GROUP BY 1, 2, 3, 4
UNION ALL
SELECT CAST(time AS DATE), user_id, os, source,
       CAST(0 AS BIGINT), CAST(0 AS BIGINT), CAST(0 AS BIGINT), count(*)
FROM message_actions
GROUP BY 1, 2, 3, 4
