WITH before_load AS {{deployment_cycles}}, after_load AS {{overwrite_cycles}}
SELECT 'insert' AS change_type, * FROM (SELECT * FROM after_load EXCEPT SELECT * FROM before_load)
UNION ALL
SELECT 'delete', * FROM (SELECT * FROM before_load EXCEPT SELECT * FROM after_load)
