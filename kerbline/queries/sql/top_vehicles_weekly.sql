WITH weekly AS (
    SELECT date_trunc('week', utc_start)::DATE AS week_start, vehicle_id, count(*) AS rides,
           sum(if(isfinite(gross_amount), round(gross_amount * 100), 0)::BIGINT)::BIGINT AS revenue_cents
    FROM {{shared/ride_facts}}
    WHERE vehicle_id IS NOT NULL AND time_ride_start IS NOT NULL
    GROUP BY ALL
)
SELECT week_start,
       row_number() OVER (PARTITION BY week_start ORDER BY revenue_cents DESC, vehicle_id)::INT AS week_rank,
       vehicle_id, qr_code, rides, revenue_cents
FROM weekly LEFT JOIN {{shared/current_codes}} USING (vehicle_id)
QUALIFY week_rank <= 10
