WITH visits AS (
    SELECT unnest([start_cell, end_cell]) AS cell,
           unnest([time_ride_start, time_ride_end]) AS instant,
           unnest([-1, 1]) AS change
    FROM {{shared/ride_facts}}
    WHERE minutes IS NOT NULL AND start_cell IS NOT NULL AND end_cell IS NOT NULL
)
SELECT *, sum(net_flow) OVER (PARTITION BY cell_lat, cell_lng ORDER BY flow_date)::BIGINT AS running_net
FROM (SELECT cell.lat AS cell_lat, cell.lng AS cell_lng, timezone('UTC', instant)::DATE AS flow_date,
             count(*) FILTER (change < 0) AS departures, count(*) FILTER (change > 0) AS arrivals,
             sum(change)::BIGINT AS net_flow
      FROM visits
      GROUP BY ALL)
