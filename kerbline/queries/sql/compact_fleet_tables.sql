SELECT table_name, vehicle_id, count(*) AS vehicle_rows,
       min(key) AS smallest_key, max(key) AS greatest_key,
       min(event) AS first_event, max(event) AS last_event
FROM (SELECT 'rides', vehicle_id, ride_id, time_ride_start FROM {{shared/merged_rides}}
      UNION ALL SELECT 'deployments', vehicle_id, task_id, time_task_resolved FROM {{shared/merged_deployments}}
      UNION ALL SELECT 'pickups', vehicle_id, task_id, time_task_created FROM {{shared/merged_pickups}}
) events(table_name, vehicle_id, key, event)
GROUP BY ALL
