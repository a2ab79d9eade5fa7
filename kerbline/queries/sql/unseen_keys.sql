SELECT feed, key_value, file_name, record_no
FROM {{shared/staged_fates}}
WHERE fate <> 'already_stored'
