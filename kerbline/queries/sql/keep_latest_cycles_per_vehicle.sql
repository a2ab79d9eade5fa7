SELECT *, dense_rank() OVER (PARTITION BY vehicle_id
                             ORDER BY time_deployment DESC NULLS FIRST, deployment_task_id)::INT AS recency
FROM {{deployment_cycles}}
WHERE vehicle_id IS NOT NULL
QUALIFY recency <= 5
