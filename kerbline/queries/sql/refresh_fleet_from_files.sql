WITH rides AS {{import_rides}}, deployments AS {{import_deployments}}, pickups AS {{import_pickups}}
SELECT * FROM {{vehicle_report}}
