-- Every day's distinct users of the day, the week and the month up to it, counted day by day.
WITH rows AS (
    SELECT CAST(time AS DATE) AS event_date, user_id FROM feed_actions
    UNION
    SELECT CAST(time AS DATE), user_id FROM message_actions
),
days AS (SELECT DISTINCT event_date FROM rows),
counted AS (
    SELECT
        d.event_date,
        count(DISTINCT r.user_id) FILTER (WHERE r.event_date = d.event_date) AS dau,
        count(DISTINCT r.user_id) FILTER (WHERE r.event_date > d.event_date - 7) AS wau,
        count(DISTINCT r.user_id) AS mau
    FROM days d
    JOIN rows r ON r.event_date BETWEEN d.event_date - 29 AND d.event_date
    GROUP BY d.event_date
)
SELECT event_date, dau, wau, mau, CAST(dau AS DOUBLE) / nullif(mau, 0) AS stickiness FROM counted
