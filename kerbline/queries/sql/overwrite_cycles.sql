WITH deployments AS {{shared/merged_deployments}}, pickups AS {{shared/merged_pickups}}
SELECT * FROM {{deployment_cycles}}
