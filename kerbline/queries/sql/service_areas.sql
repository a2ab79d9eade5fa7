WITH RECURSIVE busy AS (
    SELECT floor(start_lat * 500)::INT AS square_lat, floor(start_lng * 500)::INT AS square_lng,
           count(*) AS rides
    FROM {{shared/ride_facts}}
    WHERE start_cell IS NOT NULL
    GROUP BY square_lat, square_lng
    QUALIFY count(*) >= 2 AND count(*) * 50000 >= sum(count(*)) OVER ()
), spread(square_lat, square_lng, area) AS (
    -- Each square's name spreads to the larger squares that it can reach.
    SELECT square_lat, square_lng, [square_lat, square_lng] FROM busy
    UNION
    SELECT b.square_lat, b.square_lng, s.area
    FROM spread s
    JOIN (SELECT *, unnest([square_lat - 1, square_lat, square_lat + 1]) AS near_lat FROM busy) b
      ON b.near_lat = s.square_lat AND abs(b.square_lng - s.square_lng) <= 1
    WHERE s.area < [b.square_lat, b.square_lng]
), areas AS (
    SELECT square_lat, square_lng, min(area) AS area FROM spread GROUP BY square_lat, square_lng
)
SELECT square_lat, square_lng, rides, area[1] AS area_lat, area[2] AS area_lng,
       count(*) OVER (PARTITION BY area) AS area_squares,
       sum(rides) OVER (PARTITION BY area)::BIGINT AS area_rides
FROM busy JOIN areas USING (square_lat, square_lng)
