-- The three stored tables in one layout.
SELECT 'rides' AS feed, ride_id AS key_value, * FROM rides
UNION ALL BY NAME SELECT 'deployments' AS feed, task_id AS key_value, * FROM deployments
UNION ALL BY NAME SELECT 'pickups' AS feed, task_id AS key_value, * FROM pickups
