SELECT vehicle_id, qr_code, count(*) AS pickups,
       min(time_task_created) AS first_seen, max(time_task_created) AS last_seen
FROM pickups
GROUP BY vehicle_id, qr_code
