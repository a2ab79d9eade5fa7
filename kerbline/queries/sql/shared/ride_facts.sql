-- Rides with their distance, duration, UTC start, map cells, and whether each point is good.
SELECT *,
       (epoch_us(time_ride_end) - epoch_us(time_ride_start)) / 6e7 AS minutes,
       timezone('UTC', time_ride_start) AS utc_start,
       CASE WHEN abs(start_lat) <= 90 AND abs(start_lng) <= 180
            THEN {'lat': floor(start_lat * 100)::INT, 'lng': floor(start_lng * 100)::INT}
       END AS start_cell,
       CASE WHEN abs(end_lat) <= 90 AND abs(end_lng) <= 180
            THEN {'lat': floor(end_lat * 100)::INT, 'lng': floor(end_lng * 100)::INT}
       END AS end_cell,
       start_cell IS NOT NULL AND (start_lat <> 0 OR start_lng <> 0) AS good_start,
       end_cell IS NOT NULL AND (end_lat <> 0 OR end_lng <> 0) AS good_end
FROM {{shared/rides_with_distance}}
