SELECT qr_code, recency, recency = 1 AS is_latest,
       deployment_task_id, pickup_task_id, vehicle_id, time_deployment, time_pickup
FROM (SELECT *, row_number() OVER (
                    PARTITION BY qr_code
                    ORDER BY time_deployment DESC NULLS FIRST, deployment_task_id, pickup_task_id
                )::INT AS recency
      FROM {{deployment_cycles}}
      WHERE qr_code IS NOT NULL)
WHERE recency <= 5
