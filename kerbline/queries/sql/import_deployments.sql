SELECT * FROM main.deployments
UNION ALL
SELECT * EXCLUDE (file_name, record_no)
FROM {{read_deployments_csv}}
WHERE file_name IN (SELECT file_name FROM {{validate_files}} WHERE verdict = 'accepted')
  AND task_id NOT IN (SELECT task_id FROM main.deployments)
QUALIFY row_number() OVER (PARTITION BY task_id ORDER BY file_name, record_no) = 1
