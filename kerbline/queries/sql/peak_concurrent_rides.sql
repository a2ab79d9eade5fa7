WITH timed AS (
    SELECT * FROM rides WHERE time_ride_end > time_ride_start
), instants AS (
    SELECT instant, timezone('UTC', instant)::DATE AS ride_date,
           count(*) FILTER (time_ride_start = instant) AS starts, count(*) AS in_progress
    FROM (SELECT DISTINCT time_ride_start AS instant FROM timed)
    JOIN timed ON time_ride_start <= instant AND instant < time_ride_end
    GROUP BY instant
)
SELECT ride_date, sum(starts)::BIGINT AS rides, max(in_progress) AS peak_rides,
       first(instant ORDER BY in_progress DESC, instant) AS peak_time
FROM instants
GROUP BY ride_date
