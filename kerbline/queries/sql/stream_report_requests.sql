SELECT DISTINCT request_id, qr_code, coalesce(c.status, 'not_found') AS status,
       if(c.status = 'ok', ride_items, NULL) AS ride_items,
       if(c.status = 'ok', deployment_items, NULL) AS deployment_items,
       if(c.status = 'ok', coalesce(amount, 0), NULL) AS revenue
FROM report_requests
LEFT JOIN {{report_counts}} c USING (qr_code)
LEFT JOIN (SELECT qr_code, sum(gross_amount) AS amount
           FROM {{shared/reported_rides}} GROUP BY qr_code) USING (qr_code)
