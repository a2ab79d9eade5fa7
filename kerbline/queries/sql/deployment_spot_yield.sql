WITH spots AS (
    SELECT deployment_task_id, start_cell
    FROM {{shared/held_rides}}
    QUALIFY row_number() OVER (PARTITION BY deployment_task_id ORDER BY time_ride_start, ride_id) = 1
)
SELECT start_cell.lat AS cell_lat, start_cell.lng AS cell_lng, count(*) AS cycles,
       sum(c.rides)::BIGINT AS rides, sum(c.revenue) AS revenue, sum(c.street_hours) AS street_hours,
       24 * sum(c.revenue) / sum(c.street_hours) AS revenue_per_street_day
FROM spots JOIN {{cycle_performance}} c USING (deployment_task_id)
WHERE start_cell IS NOT NULL AND time_pickup IS NOT NULL
GROUP BY start_cell
