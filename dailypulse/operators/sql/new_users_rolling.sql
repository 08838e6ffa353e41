WITH pair_days AS (
  SELECT DISTINCT user_id, source, CAST(time AS DATE) AS d
  FROM (SELECT user_id, source, time FROM feed_actions
        UNION ALL
        SELECT user_id, source, time FROM message_actions) t
  WHERE user_id IS NOT NULL
), new_pairs AS (
  SELECT p.user_id, p.source, p.d
  FROM pair_days p
  WHERE NOT EXISTS (
    SELECT 1 FROM pair_days q
    WHERE q.user_id = p.user_id
      AND q.source IS NOT DISTINCT FROM p.source
      AND q.d BETWEEN p.d - 29 AND p.d - 1)
)
SELECT d AS event_date,
       count(DISTINCT user_id) AS new_users,
       count(DISTINCT user_id) FILTER (WHERE source = 'organic') AS org_users,
       count(DISTINCT user_id) FILTER (WHERE source = 'ads') AS ads_users
FROM new_pairs
GROUP BY d
