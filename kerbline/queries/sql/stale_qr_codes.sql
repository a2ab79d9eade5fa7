SELECT c.qr_code, c.vehicle_id, carried.qr_code AS current_qr_code, v.vehicles
FROM {{current_cycle}} c
JOIN {{shared/current_codes}} carried ON carried.vehicle_id = c.vehicle_id
JOIN (SELECT qr_code, count(DISTINCT vehicle_id) AS vehicles
      FROM {{deployment_cycles}} GROUP BY qr_code) v ON v.qr_code = c.qr_code
WHERE carried.qr_code <> c.qr_code
