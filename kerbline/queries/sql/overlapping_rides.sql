WITH timed AS (
    SELECT *, max(time_ride_end) OVER (PARTITION BY vehicle_id ORDER BY time_ride_start, ride_id
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS busy_until
    FROM rides
    WHERE vehicle_id IS NOT NULL AND time_ride_end > time_ride_start
)
SELECT ride_id, vehicle_id, busy_until,
       (epoch_us(least(time_ride_end, busy_until)) - epoch_us(time_ride_start)) / 1e6 AS overlap_seconds
FROM timed
WHERE time_ride_start < busy_until
