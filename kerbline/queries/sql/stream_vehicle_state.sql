SELECT vehicle_id, coalesce(last_deployed >= coalesce(last_picked_up, '-infinity'), false) AS on_street,
       last_deployed, last_picked_up, last_ride_start, rides, qr_code
FROM (SELECT vehicle_id,
             max(time_task_resolved) FILTER (feed = 'deployments') AS last_deployed,
             max(time_task_created) FILTER (feed = 'pickups') AS last_picked_up,
             max(time_ride_start) AS last_ride_start,
             count(ride_id) AS rides
      FROM {{shared/stored_rows}}
      WHERE vehicle_id IS NOT NULL
      GROUP BY vehicle_id)
LEFT JOIN {{shared/current_codes}} USING (vehicle_id)
