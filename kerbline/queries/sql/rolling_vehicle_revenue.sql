WITH daily AS (
    SELECT vehicle_id, utc_start::DATE AS ride_date,
           count(*) AS rides, coalesce(sum(gross_amount), 0) AS revenue
    FROM {{shared/ride_facts}}
    GROUP BY ALL
)
SELECT d.vehicle_id, d.ride_date, d.rides, d.revenue,
       (sum(e.rides) FILTER (d.ride_date - e.ride_date < 7))::BIGINT AS rides_7d,
       sum(e.revenue) FILTER (d.ride_date - e.ride_date < 7) AS revenue_7d,
       coalesce(sum(e.revenue) FILTER (d.ride_date - e.ride_date >= 7), 0) AS revenue_prior_7d
FROM daily d JOIN daily e ON e.vehicle_id = d.vehicle_id AND d.ride_date - e.ride_date BETWEEN 0 AND 13
GROUP BY ALL
