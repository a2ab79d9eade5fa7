SELECT qr_code, count(DISTINCT request_id) AS requests,
       (SELECT count(DISTINCT request_id) FROM report_requests) AS total_requests
FROM report_requests
GROUP BY qr_code
HAVING requests * 1000 >= (SELECT count(DISTINCT request_id) FROM report_requests)
