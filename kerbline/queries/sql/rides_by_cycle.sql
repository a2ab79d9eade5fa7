SELECT deployment_task_id, c.pickup_task_id, c.qr_code,
       h.ride_id, h.vehicle_id, h.time_ride_start, h.time_ride_end, h.gross_amount
FROM {{deployment_cycles}} c JOIN {{shared/held_rides}} h USING (deployment_task_id)
