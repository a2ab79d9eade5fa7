SELECT ride_id, distance FROM {{shared/rides_with_distance}}
