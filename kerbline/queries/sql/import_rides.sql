WITH rides AS (
    SELECT * FROM main.rides
    UNION ALL
    SELECT * EXCLUDE (file_name, record_no)
    FROM {{read_rides_csv}}
    WHERE file_name IN (SELECT file_name FROM {{validate_files}} WHERE verdict = 'accepted')
      AND ride_id NOT IN (SELECT ride_id FROM main.rides)
    QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY file_name, record_no) = 1
)
SELECT * FROM {{shared/rides_with_distance}}
