-- The vehicle registry without its keys, whose values are arbitrary.
SELECT vehicle_id, min(load_no) AS load_no, count(*) FILTER (load_no = 1) AS stored_rows
FROM (SELECT vehicle_id, 1 AS load_no FROM {{shared/stored_rows}}
      UNION ALL
      SELECT vehicle_id, 2 FROM {{shared/staged_rows}})
WHERE vehicle_id IS NOT NULL
GROUP BY vehicle_id
