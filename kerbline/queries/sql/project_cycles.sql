SELECT * FROM {{deployment_cycles}}
