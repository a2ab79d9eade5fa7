SELECT DISTINCT ON (feed, key_value) feed, key_value, file_name, record_no
FROM {{shared/staged_rows}}
ORDER BY feed, key_value, file_name, record_no
