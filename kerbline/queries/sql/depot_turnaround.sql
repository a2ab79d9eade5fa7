SELECT p.task_id AS pickup_task_id, p.vehicle_id, p.time_task_resolved AS time_collected,
       d.task_id AS deployment_task_id, d.time_task_resolved AS time_redeployed,
       (epoch_us(d.time_task_resolved) - epoch_us(p.time_task_resolved)) / 3.6e9 AS depot_hours
FROM pickups p
LEFT JOIN deployments d ON d.vehicle_id = p.vehicle_id AND d.time_task_resolved > p.time_task_resolved
WHERE p.vehicle_id IS NOT NULL AND p.time_task_resolved IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY p.task_id ORDER BY d.time_task_resolved, d.task_id) = 1
