SELECT *
FROM (SELECT deployment_task_id, pickup_task_id, qr_code,
             deployment_task_id NOT IN (SELECT task_id FROM deployments) AS missing_deployment,
             pickup_task_id IS NOT NULL
                 AND pickup_task_id NOT IN (SELECT task_id FROM pickups) AS missing_pickup
      FROM {{overwrite_cycles}})
WHERE missing_deployment OR missing_pickup
