SELECT task_id, vehicle_id, time_task_created,
       CASE WHEN vehicle_id IS NULL THEN 'no_vehicle'
            WHEN time_task_created IS NULL THEN 'no_time'
            WHEN NOT EXISTS (SELECT 1 FROM deployments d
                             WHERE d.vehicle_id = p.vehicle_id
                               AND d.time_task_resolved < p.time_task_created)
            THEN 'not_deployed'
            ELSE 'already_picked_up' END AS reason
FROM pickups p ANTI JOIN {{rank_pickups}} c ON c.pickup_task_id = p.task_id
