SELECT deployment_task_id, c.vehicle_id, c.time_deployment, c.time_pickup, c.street_hours,
       count(ride_id) AS rides,
       coalesce(sum(gross_amount), 0) AS revenue,
       coalesce(sum(distance), 0) AS distance_km,
       min(epoch_us(time_ride_start) - epoch_us(c.time_deployment)) / 3.6e9 AS hours_to_first_ride
FROM {{shared/dated_cycles}} c LEFT JOIN {{shared/held_rides}} USING (deployment_task_id)
GROUP BY ALL
