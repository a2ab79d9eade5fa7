WITH street AS (
    SELECT vehicle_id, sum(longest) AS street_hours
    FROM (SELECT vehicle_id, max(street_hours) AS longest
          FROM {{shared/dated_cycles}}
          WHERE time_pickup IS NOT NULL
          GROUP BY vehicle_id, time_pickup)
    GROUP BY vehicle_id
), held AS (
    SELECT DISTINCT vehicle_id, ride_id, minutes, gross_amount
    FROM {{shared/held_rides}}
    WHERE time_pickup IS NOT NULL
)
SELECT vehicle_id, street_hours, count(ride_id) AS rides,
       sum(greatest(minutes, 0)) / 60 AS ride_hours,
       coalesce(sum(gross_amount), 0) AS revenue,
       ride_hours / street_hours AS utilization,
       24 * revenue / street_hours AS revenue_per_street_day
FROM street LEFT JOIN held USING (vehicle_id)
GROUP BY vehicle_id, street_hours
