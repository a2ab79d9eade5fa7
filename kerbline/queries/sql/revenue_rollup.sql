WITH dated AS (
    SELECT *, utc_start::DATE AS ride_day, date_trunc('week', utc_start)::DATE AS ride_week,
           date_trunc('month', utc_start)::DATE AS ride_month
    FROM {{shared/ride_facts}}
)
SELECT CASE 0 WHEN grouping(ride_day) THEN 'day' WHEN grouping(ride_week) THEN 'week'
              WHEN grouping(ride_month) THEN 'month' ELSE 'all' END AS period_type,
       coalesce(ride_day, ride_week, ride_month) AS period_start,
       count(*) AS rides, count(*) - count(gross_amount) AS unpriced_rides,
       count(DISTINCT vehicle_id) AS vehicles,
       coalesce(sum(gross_amount), 0) AS revenue, coalesce(sum(distance), 0) AS distance_km
FROM dated
GROUP BY GROUPING SETS ((ride_day), (ride_week), (ride_month), ())
HAVING period_type = 'all' OR period_start IS NOT NULL
