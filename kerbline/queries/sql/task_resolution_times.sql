SELECT task_type, date_trunc('week', timezone('UTC', time_task_created))::DATE AS week_start,
       count(*) AS tasks,
       count(*) FILTER (time_task_resolved IS NULL) AS unresolved,
       count(*) FILTER (minutes < 0) AS inverted,
       avg(minutes) FILTER (minutes >= 0) AS mean_minutes,
       quantile_cont(minutes, 0.5) FILTER (minutes >= 0) AS p50_minutes,
       quantile_cont(minutes, 0.9) FILTER (minutes >= 0) AS p90_minutes
FROM (SELECT *, (epoch_us(time_task_resolved) - epoch_us(time_task_created)) / 6e7 AS minutes
      FROM {{shared/tasks}}
      WHERE time_task_created IS NOT NULL)
GROUP BY task_type, week_start
