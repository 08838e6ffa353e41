-- Each pair's first message of the day, and whether a later one goes the other way.
WITH messages AS (
    SELECT CAST(time AS DATE) AS event_date, user_id, receiver_id, time FROM message_actions
),
pairs AS (
    SELECT event_date, user_id, receiver_id, min(time) AS first_time
    FROM messages
    WHERE user_id <> receiver_id
    GROUP BY ALL
),
judged AS (
    SELECT
        event_date,
        EXISTS (
            SELECT 1 FROM messages m
            WHERE m.event_date = p.event_date AND m.time > p.first_time
              AND m.user_id = p.receiver_id AND m.receiver_id = p.user_id
        ) AS replied
    FROM pairs p
)
SELECT
    d.event_date,
    count(j.event_date) AS pairs,
    count(*) FILTER (WHERE j.replied) AS replied_pairs,
    CAST(count(*) FILTER (WHERE j.replied) AS DOUBLE) / nullif(count(j.event_date), 0) AS reply_rate
FROM (SELECT DISTINCT event_date FROM messages) d
LEFT JOIN judged j USING (event_date)
GROUP BY d.event_date
