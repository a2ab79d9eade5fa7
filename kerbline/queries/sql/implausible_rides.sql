SELECT *
FROM (SELECT ride_id,
             unnest([
                 if(time_ride_start IS NULL OR time_ride_end IS NULL, 'missing_time', NULL),
                 if(time_ride_end <= time_ride_start, 'bad_duration', NULL),
                 if(minutes > 180, 'too_long', NULL),
                 if(good_start AND good_end, NULL, 'bad_point'),
                 if(good_start AND good_end AND minutes > 0 AND distance > minutes / 2, 'too_fast', NULL),
                 if(gross_amount >= 0 AND isfinite(gross_amount), NULL, 'bad_amount')
             ]) AS problem,
             vehicle_id
      FROM {{shared/ride_facts}})
WHERE problem IS NOT NULL
