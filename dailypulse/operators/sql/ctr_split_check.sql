-- Deviations are taken from each group's rate in a second pass over its users.
WITH users AS (
    SELECT
        user_id,
        count(*) FILTER (WHERE action = 'view') AS v,
        count(*) FILTER (WHERE action = 'like') AS l
    FROM feed_actions
    WHERE user_id IS NOT NULL
    GROUP BY user_id
    HAVING count(*) FILTER (WHERE action = 'view') > 0
),
drawn AS (
    SELECT k, v, l, md5(k || ':' || user_id)[1] >= '8' AS in_b
    FROM users, range(100) AS splits(k)
),
rates AS (
    SELECT k, in_b, count(*) AS n, sum(v) AS views, sum(l)::DOUBLE / sum(v) AS ctr
    FROM drawn GROUP BY k, in_b
),
groups AS (
    SELECT k, in_b, any_value(n) AS n, any_value(ctr) AS ctr,
        CASE WHEN any_value(n) > 1 THEN any_value(n) / (any_value(n) - 1)
            * sum((l - ctr * v) ** 2) / any_value(views)::DOUBLE ** 2 END AS var
    FROM drawn JOIN rates USING (k, in_b)
    GROUP BY k, in_b
),
compared AS (
    SELECT s.k::INTEGER AS split, coalesce(a.n, 0) AS users_a, coalesce(b.n, 0) AS users_b,
        a.ctr AS ctr_a, b.ctr AS ctr_b,
        CASE WHEN a.var + b.var > 0 THEN (b.ctr - a.ctr) / sqrt(a.var + b.var) END AS z
    FROM range(100) AS s(k)
    LEFT JOIN groups a ON a.k = s.k AND NOT a.in_b
    LEFT JOIN groups b ON b.k = s.k AND b.in_b
)
SELECT *, abs(z) > 1.96 AS differs FROM compared
