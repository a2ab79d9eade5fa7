SELECT d.task_id AS deployment_task_id, d.vehicle_id, d.time_task_resolved AS time_deployment,
       p.time_task_created AS time_pickup, p.task_id AS pickup_task_id
FROM deployments d
JOIN {{next_pickup}} n ON n.deployment_task_id = d.task_id
LEFT JOIN pickups p ON p.vehicle_id = d.vehicle_id AND p.time_task_created = n.time_pickup
