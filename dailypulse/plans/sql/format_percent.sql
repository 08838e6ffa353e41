SELECT CAST(time AS DATE) AS event_date,
       coalesce(printf('%.2f%%', CAST(count(*) FILTER (WHERE action = 'like') AS DOUBLE)
         / nullif(count(*) FILTER (WHERE action = 'view'), 0) * 100), 'n/a') AS ctr_text
FROM feed_actions GROUP BY 1
