SELECT vehicle_id, time_pickup, count(*) AS deployments,
       min(time_deployment) AS first_deployed, max(time_deployment) AS last_deployed
FROM {{shared/dated_cycles}}
GROUP BY vehicle_id, time_pickup
HAVING count(*) > 1
