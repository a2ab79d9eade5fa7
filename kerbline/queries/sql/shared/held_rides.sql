-- Every pair of a dated cycle and a ride that it holds.
SELECT c.*, r.* EXCLUDE (vehicle_id)
FROM {{shared/dated_cycles}} c
JOIN {{shared/ride_facts}} r ON r.vehicle_id = c.vehicle_id
WHERE CASE WHEN c.time_pickup IS NULL THEN r.time_ride_start >= c.time_deployment
           ELSE r.time_ride_start BETWEEN c.time_deployment AND c.time_pickup
                AND r.time_ride_end BETWEEN c.time_deployment AND c.time_pickup END
