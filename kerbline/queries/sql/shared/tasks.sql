-- Both kinds of task, with the time at which each starts or ends a vehicle's street time.
SELECT 'deployment' AS task_type, task_id, vehicle_id, time_task_created, time_task_resolved,
       time_task_resolved AS event_time
FROM deployments
UNION ALL
SELECT 'pickup', task_id, vehicle_id, time_task_created, time_task_resolved, time_task_created
FROM pickups
