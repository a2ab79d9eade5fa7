SELECT DISTINCT d.task_id AS deployment_task_id, d.vehicle_id,
       d.time_task_resolved AS time_deployment, p.qr_code
FROM deployments d LEFT JOIN pickups p ON p.vehicle_id = d.vehicle_id
