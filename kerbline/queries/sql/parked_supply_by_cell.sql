WITH events AS (
    SELECT vehicle_id, time_ride_start AS instant FROM rides
    UNION ALL SELECT vehicle_id, time_task_created FROM pickups
    UNION ALL SELECT vehicle_id, time_task_resolved FROM deployments
), spells AS (
    SELECT end_cell AS cell, epoch_us(time_ride_end) AS opens,
           epoch_us(coalesce(
               (SELECT min(instant) FROM events e WHERE e.vehicle_id = r.vehicle_id AND instant >= time_ride_end),
               (SELECT max(time_ride_end) FROM rides))) AS closes
    FROM (SELECT DISTINCT vehicle_id, time_ride_end, end_cell FROM {{shared/ride_facts}}
          WHERE vehicle_id IS NOT NULL AND minutes > 0 AND end_cell IS NOT NULL) r
), stock AS (
    SELECT cell, sum(sum(change)) OVER in_order AS vehicles, lead(mark) OVER in_order - mark AS lasts
    FROM (SELECT cell, unnest([opens, closes]) AS mark, unnest([1, -1]) AS change FROM spells)
    GROUP BY cell, mark
    WINDOW in_order AS (PARTITION BY cell ORDER BY mark)
)
SELECT cell.lat AS cell_lat, cell.lng AS cell_lng, count(ride_id) AS departures, count(opens) AS spells,
       coalesce(sum(closes - opens), 0) / 36e8 AS parked_hours,
       coalesce(sum(lasts) FILTER (vehicles > 0), 0) / 36e8 AS covered_hours
FROM (SELECT start_cell AS cell, ride_id FROM {{shared/ride_facts}} WHERE start_cell IS NOT NULL
      UNION ALL BY NAME SELECT * FROM spells
      UNION ALL BY NAME SELECT * FROM stock)
GROUP BY ALL
