-- The rides that each code's report lists.
SELECT *, row_number() OVER (PARTITION BY qr_code ORDER BY time_ride_start, revenue_rank)::INT AS item_no
FROM (SELECT c.qr_code, h.*,
             row_number() OVER (PARTITION BY c.qr_code
                                ORDER BY h.gross_amount DESC NULLS FIRST, h.ride_id)::INT AS revenue_rank
      FROM {{current_cycle}} c JOIN {{shared/held_rides}} h USING (deployment_task_id))
WHERE revenue_rank <= 5
