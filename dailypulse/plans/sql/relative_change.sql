WITH r AS (
  SELECT CAST(time AS DATE) AS d,
         count(*) FILTER (WHERE action = 'view'
           AND ingested_at < CAST(CAST(time AS DATE) + 1 AS TIMESTAMP) + INTERVAL 11 HOUR) AS rep,
         count(*) FILTER (WHERE action = 'view') AS fin
  FROM feed_actions GROUP BY 1
)
SELECT d AS event_date, CAST(fin - rep AS DOUBLE) / nullif(rep, 0) AS views_restated FROM r
