SELECT * FROM main.deployments
UNION ALL
SELECT * EXCLUDE (file_name, record_no, time_received)
FROM staged_deployments
WHERE task_id NOT IN (SELECT task_id FROM main.deployments)
QUALIFY row_number() OVER (PARTITION BY task_id ORDER BY file_name, record_no) = 1
