WITH cycles AS (
    SELECT *, coalesce(time_pickup, (SELECT max(time_ride_start) FROM rides)) AS time_end
    FROM {{shared/dated_cycles}}
), marks AS (
    SELECT deployment_task_id, unnest([time_deployment, time_end]) AS mark
    FROM cycles WHERE time_end >= time_deployment
    UNION
    SELECT deployment_task_id, time_ride_start
    FROM cycles JOIN rides USING (vehicle_id)
    WHERE time_ride_start BETWEEN time_deployment AND time_end
), gaps AS (
    SELECT deployment_task_id, mark AS idle_from,
           lead(mark) OVER (PARTITION BY deployment_task_id ORDER BY mark) AS idle_to
    FROM marks
)
SELECT deployment_task_id, idle_from, vehicle_id, idle_to,
       (epoch_us(idle_to) - epoch_us(idle_from)) / 3.6e9 AS idle_hours,
       time_pickup IS NULL AND idle_to = time_end AS ongoing
FROM gaps JOIN cycles USING (deployment_task_id)
WHERE idle_hours > 48
