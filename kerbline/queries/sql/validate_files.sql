WITH files AS (
    SELECT file_name, feed,
           count(*) FILTER (record_no > 1) AS data_records,
           count(reason) AS bad_records,
           min(record_no) FILTER (reason IS NOT NULL) AS first_bad_record_no
    FROM {{shared/checked_records}}
    GROUP BY file_name, feed
)
SELECT file_name, feed, row_number() OVER (PARTITION BY feed ORDER BY file_name) AS load_order,
       data_records, bad_records, first_bad_record_no,
       CASE WHEN bad_records > 0 THEN 'rejected'
            WHEN EXISTS (SELECT 1 FROM files e
                         WHERE e.feed = f.feed AND e.file_name < f.file_name AND e.bad_records > 0)
            THEN 'blocked'
            ELSE 'accepted' END AS verdict
FROM files f
