WITH latest AS (
    SELECT * FROM {{shared/tasks}}
    WHERE vehicle_id IS NOT NULL AND event_time <= TIMESTAMPTZ '2025-04-21 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY vehicle_id
                               ORDER BY event_time DESC, task_type, task_id DESC) = 1
), parked AS (
    SELECT * FROM rides
    WHERE time_ride_end <= TIMESTAMPTZ '2025-04-21 00:00:00+00'
      AND end_lat IS NOT NULL AND end_lng IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY time_ride_end DESC, ride_id DESC) = 1
)
SELECT vehicle_id,
       CASE WHEN task_type = 'deployment' THEN 'on_street'
            WHEN time_task_resolved <= TIMESTAMPTZ '2025-04-21 00:00:00+00' THEN 'in_depot'
            ELSE 'awaiting_collection' END AS vehicle_state,
       task_id, event_time, end_lat AS last_lat, end_lng AS last_lng
FROM latest LEFT JOIN parked USING (vehicle_id)
