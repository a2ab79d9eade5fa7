WITH cycles AS {{shared/dated_cycles}}
SELECT ride_id, vehicle_id, gross_amount,
       CASE WHEN vehicle_id IS NULL THEN 'no_vehicle'
            WHEN time_ride_start IS NULL THEN 'no_start'
            WHEN NOT EXISTS (SELECT 1 FROM cycles c
                             WHERE c.vehicle_id = r.vehicle_id AND time_deployment <= time_ride_start)
            THEN 'not_deployed'
            WHEN NOT EXISTS (SELECT 1 FROM cycles c
                             WHERE c.vehicle_id = r.vehicle_id AND time_deployment <= time_ride_start
                               AND (time_pickup IS NULL OR time_ride_start <= time_pickup))
            THEN 'after_pickup'
            WHEN time_ride_end IS NULL THEN 'no_end'
            ELSE 'end_outside' END AS reason
FROM rides r
WHERE ride_id NOT IN (SELECT ride_id FROM {{shared/held_rides}})
