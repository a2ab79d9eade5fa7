SELECT deployment_task_id,
       row_number() OVER (PARTITION BY deployment_task_id
                          ORDER BY time_ride_start, revenue_rank)::INT AS item_no,
       revenue_rank, ride_id, time_ride_start, gross_amount AS revenue, distance AS ride_distance
FROM (SELECT *, row_number() OVER (PARTITION BY deployment_task_id
                                   ORDER BY gross_amount DESC NULLS FIRST, ride_id)::INT AS revenue_rank
      FROM {{shared/held_rides}})
WHERE revenue_rank <= 5
