SELECT *
FROM (SELECT task_id AS deployment_task_id, vehicle_id, time_task_resolved AS time_deployment,
             time_task_resolved + INTERVAL 24 HOURS AS deadline
      FROM deployments
      WHERE vehicle_id IS NOT NULL) d
WHERE deadline < (SELECT max(time_ride_start) FROM rides)
  AND NOT EXISTS (SELECT 1 FROM rides r
                  WHERE r.vehicle_id = d.vehicle_id
                    AND r.time_ride_start BETWEEN d.time_deployment AND d.deadline)
