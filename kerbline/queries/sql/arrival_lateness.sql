SELECT feed, timezone('UTC', time_received)::DATE AS received_date,
       count(*) AS new_rows, count(*) FILTER (delay > 24) AS late_rows,
       median(delay) AS median_hours, max(delay) AS max_hours, min(event_time) AS earliest_event
FROM (SELECT *, (epoch_us(time_received) - epoch_us(event_time)) / 3.6e9 AS delay
      FROM {{shared/staged_fates}}
      WHERE fate = 'added' AND event_time IS NOT NULL)
GROUP BY feed, received_date
