WITH waits AS (
    SELECT rides > 0 AS ridden,
           floor(greatest(0, coalesce(
               hours_to_first_ride, street_hours,
               ((SELECT epoch_us(max(time_ride_start)) FROM rides) - epoch_us(time_deployment)) / 3.6e9
           )))::BIGINT AS wait_hours
    FROM {{cycle_performance}}
), steps AS (
    SELECT wait_hours,
           (SELECT count(*) FROM waits longer WHERE longer.wait_hours >= w.wait_hours) AS at_risk,
           count(*) FILTER (ridden) AS first_rides, count(*) FILTER (NOT ridden) AS censored
    FROM waits w
    GROUP BY wait_hours
)
SELECT *, product(1 - first_rides / at_risk) OVER (ORDER BY wait_hours) AS share_waiting FROM steps
