SELECT * FROM main.pickups
UNION ALL
SELECT * EXCLUDE (file_name, record_no, time_received)
FROM staged_pickups
WHERE task_id NOT IN (SELECT task_id FROM main.pickups)
QUALIFY row_number() OVER (PARTITION BY task_id ORDER BY file_name, record_no) = 1
