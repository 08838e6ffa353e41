-- The latest text of each report and date, its whole numbers by place, and the same day's figures.
WITH latest AS (
    SELECT
        report,
        report_date,
        regexp_extract_all(
            -- Dates and percentages leave no digits behind.
            regexp_replace(
                arg_max(body, (published_at, encode(body))), '[0-9]*[.-][0-9.-]*', ' ', 'g'
            ),
            '[0-9]+'
        ) AS counts
    FROM report_archive
    WHERE report IN ('feed', 'app')
    GROUP BY report, report_date
),
names AS (
    SELECT 'feed' AS report, ['views', 'likes', 'dau'] AS metrics
    UNION ALL
    SELECT 'app', ['users', 'u_android', 'u_ios', 'new_users', 'ads_users', 'org_users', 'views',
                   'likes', 'dau_feed', 'posts', 'dau_mess', 'count_mess']
),
printed AS (
    SELECT
        report,
        report_date,
        metrics[i] AS metric,
        CASE WHEN len(counts) = len(metrics) THEN try_cast(counts[i] AS BIGINT) END AS published
    FROM (
        SELECT *, unnest(range(1, len(metrics) + 1)) AS i FROM latest JOIN names USING (report)
    )
),
feed AS (
    SELECT
        CAST(time AS DATE) AS day,
        count(*) FILTER (WHERE action = 'view') AS views,
        count(*) FILTER (WHERE action = 'like') AS likes,
        count(DISTINCT user_id) AS dau,
        count(DISTINCT post_id) AS posts
    FROM feed_actions
    GROUP BY 1
),
messages AS (
    SELECT
        CAST(time AS DATE) AS day,
        count(DISTINCT user_id) AS dau_mess,
        count(user_id) AS count_mess
    FROM message_actions
    GROUP BY 1
),
active AS (
    SELECT CAST(time AS DATE) AS day, user_id, os, source FROM feed_actions WHERE user_id IS NOT NULL
    UNION
    SELECT CAST(time AS DATE), user_id, os, source FROM message_actions WHERE user_id IS NOT NULL
),
users AS (
    SELECT
        day,
        count(DISTINCT user_id) AS users,
        count(DISTINCT user_id) FILTER (WHERE os = 'Android') AS u_android,
        count(DISTINCT user_id) FILTER (WHERE os = 'iOS') AS u_ios
    FROM active
    GROUP BY day
),
new AS (
    SELECT
        day,
        count(DISTINCT user_id) AS new_users,
        count(DISTINCT user_id) FILTER (WHERE source = 'organic') AS org_users,
        count(DISTINCT user_id) FILTER (WHERE source = 'ads') AS ads_users
    FROM active a
    WHERE NOT EXISTS (
        SELECT 1 FROM active b
        WHERE b.user_id = a.user_id AND b.source IS NOT DISTINCT FROM a.source
          AND b.day BETWEEN a.day - 29 AND a.day - 1
    )
    GROUP BY day
),
app AS (
    SELECT feed.*, dau AS dau_feed, messages.*, users.*, new.*
    FROM feed
    JOIN messages ON messages.day = feed.day
    JOIN users ON users.day = feed.day
    JOIN new ON new.day = feed.day
),
current AS (
    SELECT 'feed' AS report, day AS report_date, metric, value
    FROM (SELECT day, views, likes, dau FROM feed)
    UNPIVOT (value FOR metric IN (views, likes, dau))
    UNION ALL
    SELECT 'app', day, metric, value
    FROM (
        SELECT day, users, u_android, u_ios, new_users, ads_users, org_users, views, likes,
               dau_feed, posts, dau_mess, count_mess
        FROM app
    )
    UNPIVOT (value FOR metric IN (users, u_android, u_ios, new_users, ads_users, org_users, views,
                                  likes, dau_feed, posts, dau_mess, count_mess))
)
SELECT
    report,
    report_date,
    metric,
    published,
    value AS current,
    value - published AS difference
FROM printed
LEFT JOIN current USING (report, report_date, metric)
