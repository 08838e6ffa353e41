SELECT report, as_of, as_of - 1 AS report_date,
       count(*) AS requests,
       min(requested_at) AS first_requested_at,
       max(attempt) AS last_attempt
FROM report_requests
WHERE report IN ('feed', 'app') AND as_of IS NOT NULL
GROUP BY report, as_of
