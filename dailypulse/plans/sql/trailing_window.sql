SELECT * FROM feed_actions
WHERE CAST(time AS DATE) BETWEEN DATE '$as_of' - 7 AND DATE '$as_of' - 1
