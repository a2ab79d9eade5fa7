SELECT texts[1] AS task_id, texts[2] AS vehicle_id, texts[3] AS qr_code,
       times[4] AS time_task_created, times[5] AS time_task_resolved, file_name, record_no
FROM {{shared/checked_records}}
WHERE feed = 'pickups' AND record_no > 1 AND reason IS NULL
