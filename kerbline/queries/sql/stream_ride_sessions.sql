WITH gaps AS (
    SELECT *, epoch_us(time_ride_start) - lag(epoch_us(time_ride_start))
                  OVER (PARTITION BY vehicle_id ORDER BY time_ride_start) AS gap
    FROM rides
    WHERE vehicle_id IS NOT NULL AND time_ride_start IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap > 3600000000)
                  OVER (PARTITION BY vehicle_id ORDER BY time_ride_start) AS session_no
    FROM gaps
)
SELECT vehicle_id, min(time_ride_start) AS first_start, max(time_ride_start) AS last_start,
       count(*) AS rides, coalesce(sum(gross_amount), 0) AS revenue
FROM numbered
GROUP BY vehicle_id, session_no
