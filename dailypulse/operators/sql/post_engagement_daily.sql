SELECT
    event_date,
    post_id,
    count(*) FILTER (WHERE action = 'view') AS views,
    count(*) FILTER (WHERE action = 'like') AS likes,
    count(DISTINCT user_id) AS engaged_users,
    CAST(count(*) FILTER (WHERE action = 'view') AS DOUBLE) / nullif(any_value(all_views), 0)
        AS view_share
FROM (
    SELECT
        *,
        CAST(time AS DATE) AS event_date,
        count(*) FILTER (WHERE action = 'view') OVER (PARTITION BY CAST(time AS DATE)) AS all_views
    FROM feed_actions
)
WHERE post_id IS NOT NULL
GROUP BY event_date, post_id
