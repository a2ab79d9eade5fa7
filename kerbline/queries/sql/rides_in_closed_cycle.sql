SELECT deployment_task_id, ride_id, vehicle_id, time_ride_start, time_ride_end
FROM {{shared/held_rides}}
WHERE time_pickup IS NOT NULL
  AND deployment_task_id IN (SELECT deployment_task_id FROM {{current_cycle}})
