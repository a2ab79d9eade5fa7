SELECT qr_code, document, nullif(ride_items, 0) AS ride_items,
       if(c.ride_items < 5, deployment_items, NULL) AS deployment_items
FROM {{report_json}} JOIN {{report_counts}} c USING (qr_code, status)
WHERE status = 'ok'
