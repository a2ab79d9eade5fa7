SELECT * FROM main.rides
UNION ALL
SELECT * EXCLUDE (file_name, record_no, time_received)
FROM staged_rides
WHERE ride_id NOT IN (SELECT ride_id FROM main.rides)
QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY file_name, record_no) = 1
