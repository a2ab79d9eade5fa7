SELECT texts[1] AS ride_id, texts[2] AS vehicle_id,
       times[3] AS time_ride_start, times[4] AS time_ride_end,
       numbers[5] AS start_lat, numbers[6] AS start_lng, numbers[7] AS end_lat, numbers[8] AS end_lng,
       numbers[9] AS gross_amount, file_name, record_no
FROM {{shared/checked_records}}
WHERE feed = 'rides' AND record_no > 1 AND reason IS NULL
