WITH spans AS (
    SELECT task_type, timezone('UTC', time_task_created)::DATE AS opens,
           timezone('UTC', time_task_resolved)::DATE AS closes
    FROM {{shared/tasks}}
    WHERE coalesce(time_task_resolved, 'infinity') >= time_task_created
), dates AS (
    SELECT DISTINCT task_type, unnest([opens, coalesce(closes, opens)]) AS task_date FROM spans
)
SELECT task_type, task_date,
       count(*) FILTER (opens = task_date) AS opened,
       count(*) FILTER (closes = task_date) AS closed,
       count(*) FILTER (opens <= task_date AND (closes IS NULL OR closes > task_date)) AS backlog
FROM dates JOIN spans USING (task_type)
GROUP BY task_type, task_date
