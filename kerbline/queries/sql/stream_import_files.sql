SELECT feed, texts[1] AS key_value, file_name, record_no, texts[2] AS vehicle_id,
       times[if(feed = 'rides', 3, 4)] AS event_time
FROM {{shared/checked_records}} r
WHERE record_no > 1
  AND file_name IN (SELECT file_name FROM {{validate_files}} WHERE verdict <> 'rejected')
  AND NOT EXISTS (SELECT 1 FROM {{shared/stored_rows}} s
                  WHERE s.feed = r.feed AND s.key_value = r.texts[1])
QUALIFY row_number() OVER (PARTITION BY feed, texts[1] ORDER BY file_name, record_no) = 1
