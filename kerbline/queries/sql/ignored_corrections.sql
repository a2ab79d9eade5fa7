WITH staged AS {{shared/staged_fates}},
winners AS (
    SELECT 'stored' AS origin, * FROM {{shared/stored_rows}}
    UNION ALL BY NAME
    SELECT 'staged' AS origin, * FROM staged WHERE fate = 'added'
)
SELECT feed, s.file_name, s.record_no, key_value, w.origin AS lost_to,
       concat_ws(',',
           if(s.vehicle_id IS DISTINCT FROM w.vehicle_id, 'vehicle_id', NULL),
           if(s.qr_code IS DISTINCT FROM w.qr_code, 'qr_code', NULL),
           if(s.time_task_created IS DISTINCT FROM w.time_task_created, 'time_task_created', NULL),
           if(s.time_task_resolved IS DISTINCT FROM w.time_task_resolved, 'time_task_resolved', NULL),
           if(s.time_ride_start IS DISTINCT FROM w.time_ride_start, 'time_ride_start', NULL),
           if(s.time_ride_end IS DISTINCT FROM w.time_ride_end, 'time_ride_end', NULL),
           if(s.start_lat IS DISTINCT FROM w.start_lat, 'start_lat', NULL),
           if(s.start_lng IS DISTINCT FROM w.start_lng, 'start_lng', NULL),
           if(s.end_lat IS DISTINCT FROM w.end_lat, 'end_lat', NULL),
           if(s.end_lng IS DISTINCT FROM w.end_lng, 'end_lng', NULL),
           if(s.gross_amount IS DISTINCT FROM w.gross_amount, 'gross_amount', NULL)) AS changed_columns
FROM staged s JOIN winners w USING (feed, key_value)
WHERE changed_columns <> ''
