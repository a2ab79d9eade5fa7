SELECT timezone('UTC', date_trunc('hour', utc_start)) AS hour_start, count(*) AS rides,
       coalesce(sum(gross_amount), 0) AS revenue, coalesce(sum(distance), 0) AS distance_km
FROM {{shared/ride_facts}}
WHERE time_ride_start IS NOT NULL
GROUP BY hour_start
