SELECT report, report_date,
       arg_max(body, (published_at, body)) AS body,
       max(published_at) AS published_at,
       count(*) AS copies
FROM report_archive
GROUP BY report, report_date
