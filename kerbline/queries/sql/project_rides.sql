WITH rides AS (SELECT * FROM staged_rides)
SELECT * FROM {{shared/rides_with_distance}}
