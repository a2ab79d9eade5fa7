SELECT task_id AS deployment_task_id, vehicle_id, time_task_resolved AS time_deployment,
       (SELECT min(p.time_task_created) FROM pickups p
        WHERE p.vehicle_id = d.vehicle_id AND p.time_task_created > d.time_task_resolved) AS time_pickup
FROM deployments d
