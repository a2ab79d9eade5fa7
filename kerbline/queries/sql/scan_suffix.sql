SELECT file_name,
       count(*) FILTER (record_no > 1) AS data_records,
       count(ride_id) AS good_records,
       min(time_ride_start) AS first_start,
       max(time_ride_start) AS last_start
FROM bucket_records LEFT JOIN {{read_rides_csv}} USING (file_name, record_no)
WHERE regexp_full_match(file_name, 'rides/[^/]*\.csv')
GROUP BY file_name
