SELECT feed, file_name, count(*) AS data_records,
       count(*) FILTER (fate = 'added') AS rows_added,
       count(*) FILTER (fate = 'already_stored') AS already_stored,
       count(*) FILTER (fate = 'repeated') AS repeated_keys
FROM {{shared/staged_fates}}
GROUP BY feed, file_name
