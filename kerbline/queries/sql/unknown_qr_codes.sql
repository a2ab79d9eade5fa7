SELECT qr_code, count(DISTINCT request_id) AS requests,
       min(time_requested) AS first_requested, max(time_requested) AS last_requested,
       EXISTS (SELECT 1 FROM pickups p WHERE p.qr_code = r.qr_code) AS seen_in_pickups
FROM report_requests r ANTI JOIN {{deployment_cycles}} USING (qr_code)
GROUP BY qr_code
