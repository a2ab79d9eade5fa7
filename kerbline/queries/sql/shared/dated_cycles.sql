SELECT *, (epoch_us(time_pickup) - epoch_us(time_deployment)) / 3.6e9 AS street_hours
FROM {{next_pickup}}
WHERE vehicle_id IS NOT NULL AND time_deployment IS NOT NULL
