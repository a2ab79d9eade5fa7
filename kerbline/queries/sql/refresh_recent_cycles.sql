WITH rebuilt AS {{overwrite_cycles}},
candidates AS (
    SELECT *, true AS refreshed FROM rebuilt
    UNION ALL
    SELECT *, false FROM {{deployment_cycles}}
)
SELECT *
FROM candidates
WHERE refreshed = coalesce(
    timezone('UTC', time_deployment)::DATE
        > (SELECT timezone('UTC', max(time_deployment))::DATE - 21 FROM rebuilt),
    false)
