SELECT task_id AS deployment_task_id,
       json_object('deployment_task_id', task_id, 'vehicle_id', vehicle_id,
                   'time_deployment', replace(resolved, '.000000', ''))::VARCHAR AS record
FROM (SELECT *, strftime(timezone('UTC', time_task_resolved), '%Y-%m-%dT%H:%M:%S.%f+00:00') AS resolved
      FROM deployments)
