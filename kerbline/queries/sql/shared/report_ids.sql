-- Each report summed up by its status and the ids of its items.
SELECT qr_code, status, coalesce(r.ids, '') AS ride_ids, coalesce(d.ids, '') AS deployment_task_ids
FROM {{report_counts}}
LEFT JOIN (SELECT qr_code, string_agg(ride_id, ',' ORDER BY item_no) AS ids
           FROM {{shared/reported_rides}} GROUP BY qr_code) r USING (qr_code)
LEFT JOIN (SELECT qr_code, string_agg(deployment_task_id, ',' ORDER BY item_no) AS ids
           FROM {{backfill_deployments}} GROUP BY qr_code) d USING (qr_code)
