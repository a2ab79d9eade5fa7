SELECT ride_id, gross_amount::VARCHAR AS revenue, distance::VARCHAR AS ride_distance,
       replace(strftime(timezone('UTC', time_ride_start), '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '')
           AS time_ride_start,
       replace(strftime(timezone('UTC', time_ride_end), '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '')
           AS time_ride_end
FROM {{shared/rides_with_distance}}
