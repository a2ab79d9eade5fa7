WITH ride_lists AS (
    SELECT qr_code, list(record::JSON ORDER BY item_no) AS ride_list
    FROM {{shared/reported_rides}} JOIN {{ride_records}} USING (ride_id)
    GROUP BY qr_code
), cycle_lists AS (
    SELECT qr_code, list(record::JSON ORDER BY item_no) AS cycle_list
    FROM {{backfill_deployments}} JOIN {{deployment_records}} USING (deployment_task_id)
    GROUP BY qr_code
)
SELECT qr_code, status,
       CASE WHEN status <> 'ok' THEN NULL
            WHEN ride_items = 5 THEN json_object('rides', ride_list)
            WHEN ride_items = 0 THEN json_object('deployments', coalesce(cycle_list, []))
            ELSE json_object('rides', ride_list, 'deployments', coalesce(cycle_list, []))
       END::VARCHAR AS document
FROM {{report_counts}} LEFT JOIN ride_lists USING (qr_code) LEFT JOIN cycle_lists USING (qr_code)
