-- The three staged tables in one layout.
SELECT 'rides' AS feed, ride_id AS key_value, time_ride_start AS event_time, *
FROM staged_rides
UNION ALL BY NAME
SELECT 'deployments' AS feed, task_id AS key_value, time_task_resolved AS event_time, *
FROM staged_deployments
UNION ALL BY NAME
SELECT 'pickups' AS feed, task_id AS key_value, time_task_created AS event_time, *
FROM staged_pickups
