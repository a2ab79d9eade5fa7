WITH RECURSIVE trips AS (
    SELECT start_cell, end_cell
    FROM {{shared/ride_facts}}
    WHERE start_cell IS NOT NULL AND end_cell IS NOT NULL
), cells AS (
    SELECT cell, count(start_cell) AS departures
    FROM (SELECT DISTINCT unnest([start_cell, end_cell]) AS cell FROM trips)
    LEFT JOIN trips ON start_cell = cell
    GROUP BY cell
), shares(step, cell, fleet_share) AS (
    SELECT 0, cell, 1 / count(*) OVER () FROM cells
    UNION ALL
    SELECT step + 1, coalesce(end_cell, cell), sum(fleet_share / greatest(departures, 1))
    FROM shares JOIN cells USING (cell) LEFT JOIN trips ON start_cell = cell
    WHERE step < 10
    GROUP BY ALL
)
SELECT cell.lat AS cell_lat, cell.lng AS cell_lng, departures, coalesce(fleet_share, 0) AS fleet_share
FROM cells LEFT JOIN (SELECT * FROM shares WHERE step = 10) USING (cell)
