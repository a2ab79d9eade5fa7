SELECT ride_id, r.vehicle_id, h.deployment_task_id, h.time_deployment, h.time_pickup,
       count(h.deployment_task_id) OVER (PARTITION BY ride_id) AS holding_cycles
FROM rides r LEFT JOIN {{shared/held_rides}} h USING (ride_id)
QUALIFY row_number() OVER (PARTITION BY ride_id
                           ORDER BY h.time_deployment DESC, h.deployment_task_id) = 1
