WITH rides AS {{shared/merged_rides}}
SELECT * FROM {{shared/rides_with_distance}}
