WITH launches AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_week) AS cohort_vehicles
    FROM (SELECT vehicle_id,
                 date_trunc('week', timezone('UTC', min(time_task_resolved)))::DATE AS cohort_week
          FROM deployments
          WHERE vehicle_id IS NOT NULL
          GROUP BY vehicle_id)
)
SELECT cohort_week, ((utc_start::DATE - cohort_week) // 7)::INT AS age_weeks, cohort_vehicles,
       count(DISTINCT vehicle_id) AS active_vehicles,
       count(*) AS rides, coalesce(sum(gross_amount), 0) AS revenue
FROM launches JOIN {{shared/ride_facts}} USING (vehicle_id)
WHERE utc_start::DATE >= cohort_week
GROUP BY ALL
