SELECT feed AS table_name, key_value,
       count(*) FILTER (file_name IS NULL) AS stored_rows,
       count(file_name) AS staged_rows,
       count(DISTINCT (vehicle_id, qr_code, time_task_created, time_task_resolved, time_ride_start,
                       time_ride_end, start_lat, start_lng, end_lat, end_lng, gross_amount)) AS versions
FROM (SELECT * FROM {{shared/stored_rows}} UNION ALL BY NAME SELECT * FROM {{shared/staged_rows}})
GROUP BY feed, key_value
HAVING key_value IS NULL OR count(*) > 1
