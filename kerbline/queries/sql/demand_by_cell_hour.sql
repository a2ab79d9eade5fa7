SELECT *, rides / sum(rides) OVER (PARTITION BY cell_lat, cell_lng) AS share_of_cell
FROM (SELECT start_cell.lat AS cell_lat, start_cell.lng AS cell_lng,
             isodow(utc_start)::INT AS weekday_no, hour(utc_start)::INT AS hour_no,
             count(*) AS rides, coalesce(sum(gross_amount), 0) AS revenue
      FROM {{shared/ride_facts}}
      WHERE start_cell IS NOT NULL AND time_ride_start IS NOT NULL
      GROUP BY ALL)
