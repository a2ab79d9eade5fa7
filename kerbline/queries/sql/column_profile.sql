WITH cells AS (
    SELECT 'rides' AS table_name, *
    FROM (SELECT COLUMNS('_id|time')::VARCHAR, (COLUMNS('_lat|_lng|amount') + 0)::VARCHAR FROM rides)
         UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'deployments', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM deployments)
         UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'pickups', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM pickups)
         UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT d.table_name, d.column_name,
       count(c.column_name) AS total_rows,
       count(c.column_name) - count(cell) AS null_rows,
       count(DISTINCT cell) AS distinct_values,
       if(data_type = 'VARCHAR', count(*) FILTER (cell = ''), NULL) AS empty_rows,
       if(data_type = 'VARCHAR', max(length(cell)), NULL)::INT AS max_length
FROM information_schema.columns d
LEFT JOIN cells c ON c.table_name = d.table_name AND c.column_name = d.column_name
WHERE d.table_name IN ('rides', 'deployments', 'pickups')
GROUP BY d.table_name, d.column_name, data_type
