SELECT p.project_id, p.name AS project_name, p.client_name, u.full_name AS owner_name, e.last_log_date,
       date_diff('day', e.last_log_date, today.d) AS days_since_last_log,
       (SELECT count(*) FROM tasks t WHERE t.project_id = p.project_id AND t.is_deleted IS NOT TRUE
        AND t.status IS DISTINCT FROM 'completed') AS open_task_count,
       p.budget_left
FROM p CROSS JOIN today LEFT JOIN u ON u.user_id = p.owner_id
LEFT JOIN (SELECT project_id, max(log_date) AS last_log_date FROM timelogs WHERE minutes > 0 GROUP BY 1) e
  ON e.project_id = p.project_id
WHERE p.archived_at IS NULL
ORDER BY days_since_last_log DESC NULLS FIRST, p.project_id
