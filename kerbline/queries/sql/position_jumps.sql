WITH pairs AS (
    SELECT *, lag(facts) OVER (PARTITION BY vehicle_id ORDER BY time_ride_start, ride_id) AS previous
    FROM {{shared/ride_facts}} facts
    WHERE vehicle_id IS NOT NULL AND time_ride_start IS NOT NULL
), jumps AS (
    -- Each move between two rides, laid out like a ride so that it is measured like one.
    WITH rides AS (
        SELECT * REPLACE (previous.end_lat AS end_lat, previous.end_lng AS end_lng)
        FROM pairs
        WHERE good_start AND previous.good_end
    )
    SELECT ride_id, distance AS jump_km FROM {{shared/rides_with_distance}}
)
SELECT ride_id, previous.ride_id AS previous_ride_id, vehicle_id, jump_km
FROM pairs r JOIN jumps USING (ride_id)
WHERE jump_km > 0.5
  AND NOT EXISTS (SELECT 1 FROM pickups p
                  WHERE p.vehicle_id = r.vehicle_id
                    AND p.time_task_created BETWEEN r.previous.time_ride_start AND r.time_ride_start)
