SELECT file_name, record_no, feed, reason, record_text
FROM {{shared/checked_records}}
WHERE reason IS NOT NULL
