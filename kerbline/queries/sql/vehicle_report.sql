WITH codes AS {{report_counts}},
items AS (
    SELECT qr_code, item_no, 'ride' AS item_type, gross_amount AS revenue, distance AS ride_distance,
           time_ride_start, time_ride_end, start_lat, start_lng, end_lat, end_lng
    FROM {{shared/reported_rides}}
    UNION ALL BY NAME
    SELECT qr_code, ride_items + item_no AS item_no, 'deployment' AS item_type,
           deployment_task_id, vehicle_id, time_deployment
    FROM {{backfill_deployments}} JOIN codes USING (qr_code)
)
SELECT codes.qr_code, coalesce(item_no, 0) AS item_no, status, items.* EXCLUDE (qr_code, item_no)
FROM codes LEFT JOIN items ON items.qr_code = codes.qr_code
