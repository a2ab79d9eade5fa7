WITH ages AS (
    SELECT (epoch_us(time_ride_start) - epoch_us(time_deployment)) // 86400000000 AS age_days,
           count(*) AS rides, coalesce(sum(gross_amount), 0) AS revenue
    FROM {{shared/held_rides}}
    WHERE time_pickup IS NOT NULL
    GROUP BY age_days
)
SELECT age_days, count(*) AS cycles, rides, revenue, revenue / count(*) AS revenue_per_cycle
FROM ages JOIN {{shared/dated_cycles}} ON street_hours >= age_days * 24
GROUP BY age_days, rides, revenue
