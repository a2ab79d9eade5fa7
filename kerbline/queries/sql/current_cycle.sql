SELECT deployment_task_id, pickup_task_id, vehicle_id, qr_code, time_deployment, time_pickup
FROM {{latest_cycles}}
WHERE is_latest
