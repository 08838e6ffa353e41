-- Spellings are looked up in a table of known values; rows that then agree are one action.
WITH known(kind, value) AS (
    VALUES ('action', 'view'), ('action', 'like'), ('os', 'Android'), ('os', 'iOS'), ('os', 'Web'),
        ('source', 'organic'), ('source', 'ads'), ('source', 'referral')
),
rows AS (
    SELECT 'feed' AS product, user_id, post_id AS target_id, action, time, os, source, ingested_at
    FROM feed_actions
    UNION ALL
    SELECT 'messenger', user_id, receiver_id, 'message', time, os, source, ingested_at
    FROM message_actions
)
SELECT
    time::DATE AS event_date, product, user_id, target_id, coalesce(a.value, action) AS action,
    time, coalesce(o.value, os) AS os, coalesce(s.value, source) AS source,
    min(ingested_at) AS ingested_at, count(*) AS copies
FROM rows
LEFT JOIN known a ON a.kind = 'action' AND lower(a.value) = lower(trim(action, ' '))
LEFT JOIN known o ON o.kind = 'os' AND lower(o.value) = lower(trim(os, ' '))
LEFT JOIN known s ON s.kind = 'source' AND lower(s.value) = lower(trim(source, ' '))
WHERE user_id IS NOT NULL AND target_id IS NOT NULL AND action IS NOT NULL
GROUP BY ALL
