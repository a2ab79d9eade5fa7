WITH RECURSIVE pairs AS (
    SELECT DISTINCT vehicle_id, qr_code FROM pickups WHERE vehicle_id IS NOT NULL
), reach(vehicle_id, other) AS (
    SELECT vehicle_id, vehicle_id FROM pairs
    UNION
    SELECT reach.vehicle_id, b.vehicle_id
    FROM reach JOIN pairs a ON a.vehicle_id = reach.other JOIN pairs b ON b.qr_code = a.qr_code
), members AS (
    SELECT vehicle_id, min(other) AS group_id FROM reach GROUP BY vehicle_id
)
SELECT vehicle_id, group_id, group_vehicles, group_codes
FROM members
JOIN (SELECT group_id, count(DISTINCT vehicle_id) AS group_vehicles,
             count(DISTINCT qr_code) AS group_codes
      FROM members JOIN pairs USING (vehicle_id)
      GROUP BY group_id) USING (group_id)
