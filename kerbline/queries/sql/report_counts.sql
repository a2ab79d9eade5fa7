WITH codes AS (
    SELECT qr_code, count(*) AS cycles, bool_or(is_latest AND time_deployment IS NULL) AS undated
    FROM {{latest_cycles}}
    GROUP BY qr_code
), listed AS (
    SELECT qr_code, count(*) AS n FROM {{shared/reported_rides}} GROUP BY qr_code
)
SELECT qr_code, if(undated, 'undated_latest_cycle', 'ok') AS status,
       coalesce(n, 0)::INT AS ride_items,
       if(undated, 0, least(5 - ride_items, cycles - 1))::INT AS deployment_items,
       (cycles - 1)::INT AS remaining_cycles
FROM codes LEFT JOIN listed USING (qr_code)
