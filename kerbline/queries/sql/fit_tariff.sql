WITH usable AS (
    SELECT floor(start_lat)::INT AS region_lat, floor(start_lng)::INT AS region_lng, minutes, gross_amount
    FROM {{shared/ride_facts}}
    WHERE start_cell IS NOT NULL
      AND minutes > 0 AND minutes <= 120 AND gross_amount > 0 AND gross_amount < 100
), lines AS (
    SELECT region_lat, region_lng, count(*) AS rides,
           regr_intercept(gross_amount, minutes) AS unlock_fee,
           regr_slope(gross_amount, minutes) AS per_minute
    FROM usable
    GROUP BY region_lat, region_lng
    HAVING count(*) >= 30 AND count(DISTINCT minutes) > 1
)
SELECT lines.*, sqrt(avg(pow(gross_amount - unlock_fee - per_minute * minutes, 2))) AS rmse
FROM lines JOIN usable USING (region_lat, region_lng)
GROUP BY ALL
