SELECT r.report, r.as_of, r.as_of - 1 AS report_date, min(r.requested_at) AS first_requested_at
FROM report_requests r
WHERE r.report IN ('feed', 'app') AND r.as_of IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM report_archive a
                  WHERE a.report = r.report AND a.report_date = r.as_of - 1)
GROUP BY r.report, r.as_of
