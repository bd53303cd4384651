SELECT f.rule, f.project_id, po.name AS project_name, po.client_name, po.owner_name,
       sum(f.n) AS findings, sum(f.minutes) / 60 AS hours
FROM (
  SELECT 'missing_activity_with_time' AS rule, project_id, 1 AS n, NULL AS minutes FROM (@exception_missing_activity_with_time@)
  UNION ALL SELECT 'missing_activity_no_time', project_id, task_count, NULL FROM (@exception_missing_activity_no_time@)
  UNION ALL SELECT 'missing_estimate', project_id, 1, NULL FROM (@exception_missing_estimate@)
  UNION ALL SELECT 'recurring_compliance', project_id, 1, NULL FROM (@exception_recurring_compliance@)
  UNION ALL SELECT 'billable_time_internal', project_id, 1, minutes FROM (@exception_billable_time_internal@)
  UNION ALL SELECT 'long_time_entries', project_id, 1, minutes FROM timelogs
            WHERE hours > 2 AND (task_id IS NULL OR task_id <> 9900001)
  UNION ALL SELECT 'time_without_task', project_id, 1, minutes FROM timelogs, today
            WHERE task_id IS NULL AND log_date >= CAST(date_trunc('quarter', today.d) - INTERVAL 3 MONTH AS DATE)
) f LEFT JOIN po ON po.project_id = f.project_id
GROUP BY ALL
