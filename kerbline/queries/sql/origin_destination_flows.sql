SELECT start_cell.lat AS from_lat, start_cell.lng AS from_lng,
       end_cell.lat AS to_lat, end_cell.lng AS to_lng,
       count(*) AS rides, coalesce(sum(gross_amount), 0) AS revenue, avg(distance) AS mean_km,
       median(minutes) FILTER (minutes > 0) AS median_minutes
FROM {{shared/ride_facts}}
WHERE start_cell IS NOT NULL AND end_cell IS NOT NULL
GROUP BY ALL
