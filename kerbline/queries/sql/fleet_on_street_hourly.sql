WITH events AS (
    SELECT *, timezone('UTC', date_trunc('hour', timezone('UTC', event_time))) AS hour_start
    FROM {{shared/tasks}}
    WHERE vehicle_id IS NOT NULL AND event_time IS NOT NULL
), stays AS (
    SELECT task_type, hour_start AS since,
           lead(hour_start) OVER (PARTITION BY vehicle_id ORDER BY event_time, task_type DESC) AS until
    FROM events
)
SELECT hour_start,
       count(*) FILTER (task_type = 'deployment') AS deployments,
       count(*) FILTER (task_type = 'pickup') AS pickups,
       (SELECT count(*) FROM stays
        WHERE stays.task_type = 'deployment' AND since <= hour_start
          AND coalesce(until, 'infinity') > hour_start) AS on_street
FROM events
GROUP BY hour_start
