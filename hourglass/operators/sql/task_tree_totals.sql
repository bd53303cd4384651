SELECT * FROM (
  WITH RECURSIVE tree AS (
    SELECT t.task_id, t.task_id AS top_task_id, t.name AS top_task_name, 1 AS level
    FROM tasks t WHERE NOT EXISTS (SELECT 1 FROM tasks q WHERE q.task_id = t.parent_task_id)
    UNION ALL
    SELECT t.task_id, tree.top_task_id, tree.top_task_name, tree.level + 1
    FROM tasks t JOIN tree ON t.parent_task_id = tree.task_id
  ),
  logged AS (SELECT task_id, sum(minutes) AS minutes FROM timelogs GROUP BY task_id)
  SELECT tree.top_task_id, tree.top_task_name, count(*) AS tasks, max(tree.level) AS levels,
         count(*) FILTER (WHERE t.status IS DISTINCT FROM 'completed') AS open_tasks,
         coalesce(sum(t.estimate_minutes), 0) / 60 AS estimate_hours, coalesce(sum(logged.minutes), 0) / 60 AS hours
  FROM tasks t LEFT JOIN tree ON tree.task_id = t.task_id LEFT JOIN logged ON logged.task_id = t.task_id
  GROUP BY tree.top_task_id, tree.top_task_name
)
