SELECT qr_code, revenue_rank, ride_id, time_ride_start, gross_amount AS revenue
FROM {{shared/reported_rides}}
