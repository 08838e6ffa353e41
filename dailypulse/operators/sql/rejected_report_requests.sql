SELECT * FROM (
  SELECT request_id, report, as_of, requested_at, attempt,
         CASE WHEN report IS NULL THEN 'missing report name'
              WHEN report NOT IN ('feed', 'app') THEN 'unknown report name'
              WHEN as_of IS NULL THEN 'missing run date'
         END AS reason
  FROM report_requests
) t
WHERE reason IS NOT NULL
