SELECT ride_id, vehicle_id, gross_amount,
       first_value(ride_id) OVER trip AS kept_ride_id,
       first_value(gross_amount) OVER trip AS kept_amount
FROM rides
WHERE vehicle_id IS NOT NULL AND time_ride_start IS NOT NULL AND time_ride_end IS NOT NULL
WINDOW trip AS (PARTITION BY vehicle_id, time_ride_start, time_ride_end ORDER BY ride_id)
QUALIFY ride_id <> kept_ride_id
