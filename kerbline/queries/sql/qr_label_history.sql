WITH numbered AS (
    SELECT *,
           row_number() OVER (PARTITION BY vehicle_id ORDER BY time_task_created, task_id) AS place,
           row_number() OVER (PARTITION BY vehicle_id, qr_code
                              ORDER BY time_task_created, task_id) AS place_with_code
    FROM pickups
    WHERE vehicle_id IS NOT NULL AND qr_code IS NOT NULL AND time_task_created IS NOT NULL
), runs AS (
    SELECT vehicle_id, qr_code, min(place) AS first_place,
           min(time_task_created) AS valid_from, count(*) AS pickups
    FROM numbered
    GROUP BY vehicle_id, qr_code, place - place_with_code
)
SELECT vehicle_id, row_number() OVER in_order AS version_no, qr_code,
       valid_from, lead(valid_from) OVER in_order AS valid_to, pickups
FROM runs
WINDOW in_order AS (PARTITION BY vehicle_id ORDER BY first_place)
