SELECT vehicle_id, qr_code
FROM pickups
WHERE time_task_created IS NOT NULL AND qr_code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY time_task_created DESC, task_id DESC) = 1
