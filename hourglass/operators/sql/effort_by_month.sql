SELECT a.rollup_task_id, a.rollup_task_name, a.log_month, a.hours, a.entries, e.estimate_minutes / 60 AS estimate_hours
FROM (
  SELECT r.rollup_task_id, r.rollup_task_name, CAST(date_trunc('month', tl.log_date) AS DATE) AS log_month,
         sum(tl.minutes) / 60 AS hours, count(*) AS entries
  FROM timelogs tl LEFT JOIN roll r ON r.task_id = tl.task_id
  WHERE tl.task_id IS NOT NULL
  GROUP BY ALL
) a LEFT JOIN tasks e ON e.task_id = a.rollup_task_id
