SELECT qr_code, item_no, ride_id, time_ride_start, gross_amount AS revenue
FROM {{shared/reported_rides}}
