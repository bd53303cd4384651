WITH work AS (
  SELECT t.task_id,
         CASE WHEN t.estimate_minutes <> 0 THEN greatest(t.estimate_minutes - COALESCE(
           (SELECT sum(x.minutes) FROM timelogs x WHERE x.task_id = t.task_id), 0), 0) / 60 END AS remaining,
         list_intersect(t.assignee_user_ids, (SELECT list(user_id) FROM users)) AS people
  FROM tasks t LEFT JOIN p ON p.project_id = t.project_id
  WHERE t.is_deleted IS NOT TRUE AND t.status IS DISTINCT FROM 'completed' AND p.archived_at IS NULL
),
shares AS (
  SELECT unnest(CASE WHEN len(people) = 0 THEN [NULL] ELSE people END) AS user_id,
         remaining / greatest(len(people), 1) AS share
  FROM work
)
SELECT s.user_id, any_value(u.is_deleted) AS is_former, count(*) AS open_tasks,
       count(*) FILTER (WHERE share IS NULL) AS unestimated_tasks, COALESCE(sum(share), 0) AS remaining_hours,
       any_value(w.hours) AS weekly_hours, COALESCE(sum(share), 0) / nullif(any_value(w.hours), 0) AS weeks_of_work
FROM shares s LEFT JOIN u ON u.user_id = s.user_id
LEFT JOIN (SELECT tw_userid, max(min_value) AS hours FROM user_targets GROUP BY 1) w ON w.tw_userid = s.user_id
GROUP BY s.user_id
