SELECT * FROM {{append_new_rows}} WHERE ride_id NOT IN (SELECT ride_id FROM rides)
