SELECT qr_code, recency - 1 AS item_no, deployment_task_id, vehicle_id, time_deployment
FROM {{latest_cycles}} JOIN {{report_counts}} USING (qr_code)
WHERE recency - 1 BETWEEN 1 AND deployment_items
