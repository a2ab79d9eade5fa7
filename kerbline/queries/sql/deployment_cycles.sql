SELECT deployment_task_id, n.pickup_task_id, n.vehicle_id, q.qr_code, n.time_deployment, n.time_pickup
FROM {{rank_pickups}} n JOIN {{attach_qr_codes}} q USING (deployment_task_id)
