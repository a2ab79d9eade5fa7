SELECT ride_id,
       json_object('revenue', revenue, 'ride_distance', ride_distance,
                   'time_ride_start', time_ride_start, 'time_ride_end', time_ride_end,
                   'start_point', start_point::JSON, 'end_point', end_point::JSON)::VARCHAR AS record
FROM {{format_report_fields}} JOIN {{ride_points}} USING (ride_id)
