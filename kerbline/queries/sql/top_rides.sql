SELECT DISTINCT deployment_task_id, revenue_rank, ride_id, gross_amount
FROM {{shared/reported_rides}}
