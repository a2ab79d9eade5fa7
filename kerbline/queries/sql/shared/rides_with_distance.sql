SELECT ride_id, vehicle_id, time_ride_start, time_ride_end, start_lat, start_lng, end_lat, end_lng,
       CASE WHEN isfinite(start_lat + start_lng + end_lat + end_lng)
            THEN 2 * 3958.747716 * asin(sqrt(least(1, greatest(0,
                     pow(sin((radians(end_lat) - radians(start_lat)) / 2), 2)
                     + cos(radians(start_lat)) * cos(radians(end_lat))
                       * pow(sin((radians(end_lng) - radians(start_lng)) / 2), 2))))) * 1.609
            WHEN start_lat + start_lng + end_lat + end_lng IS NOT NULL THEN 'NaN'::DOUBLE
       END AS distance,
       gross_amount
FROM rides
