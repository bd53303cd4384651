WITH models AS (
  SELECT t.sequence_id, t.tasklist_name, p.category_name, sum(x.minutes) AS logged
  FROM tasks t JOIN timelogs x ON x.task_id = t.task_id LEFT JOIN p ON p.project_id = t.project_id
  WHERE t.status = 'completed' AND t.is_deleted IS NOT TRUE
  GROUP BY t.task_id, t.sequence_id, t.tasklist_name, p.category_name HAVING sum(x.minutes) > 0
),
series AS (SELECT sequence_id, count(*) AS n, median(logged) AS m FROM models GROUP BY 1),
lists AS (SELECT category_name, tasklist_name, count(*) AS n, median(logged) AS m FROM models GROUP BY 1, 2),
categories AS (SELECT category_name, count(*) AS n, median(logged) AS m FROM models GROUP BY 1)
SELECT t.task_id,
       CASE WHEN s.n > 0 THEN 'series' WHEN l.n > 0 THEN 'tasklist' WHEN c.n > 0 THEN 'category' ELSE 'none' END AS basis,
       COALESCE(s.n, l.n, c.n, 0) AS models, COALESCE(s.m, l.m, c.m) AS proposed_minutes
FROM (@exception_missing_estimate@) lacking JOIN tasks t ON t.task_id = lacking.task_id
LEFT JOIN series s ON s.sequence_id = t.sequence_id
LEFT JOIN lists l ON l.category_name = lacking.category_name AND l.tasklist_name = t.tasklist_name
LEFT JOIN categories c ON c.category_name = lacking.category_name
WHERE t.status IS DISTINCT FROM 'completed'
