WITH rows_n AS (
  SELECT user_id, post_id, action, time, os, source, ingested_at, count(*) AS n
  FROM feed_actions
  GROUP BY ALL
)
SELECT CAST(time AS DATE) AS event_date,
       CAST(sum(n) AS BIGINT) AS total_rows,
       CAST(coalesce(sum(n) FILTER (WHERE user_id IS NULL), 0) AS BIGINT) AS null_user_rows,
       CAST(coalesce(sum(n) FILTER (WHERE post_id IS NULL), 0) AS BIGINT) AS null_post_rows,
       CAST(coalesce(sum(n) FILTER (WHERE action IS NULL OR action NOT IN ('view', 'like')), 0) AS BIGINT) AS other_action_rows,
       CAST(coalesce(sum(n) FILTER (WHERE os IS NULL OR os NOT IN ('Android', 'iOS')), 0) AS BIGINT) AS other_os_rows,
       CAST(coalesce(sum(n) FILTER (WHERE source IS NULL OR source NOT IN ('organic', 'ads')), 0) AS BIGINT) AS other_source_rows,
       CAST(sum(n - 1) AS BIGINT) AS repeat_rows,
       CAST(coalesce(sum(n) FILTER (WHERE ingested_at >= CAST(CAST(time AS DATE) + 1 AS TIMESTAMP) + INTERVAL 11 HOUR), 0) AS BIGINT) AS late_rows
FROM rows_n
GROUP BY 1
