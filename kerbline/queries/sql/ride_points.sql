SELECT ride_id,
       json_object('latitude', start_lat, 'longitude', start_lng)::VARCHAR AS start_point,
       json_object('latitude', end_lat, 'longitude', end_lng)::VARCHAR AS end_point
FROM rides
