-- Shared definitions, inlined at the top of every statement below: the report
-- clock (the latest landing instant), today in the reporting zone, one row per
-- project and per user (latest load first), and the trimmed lookup, one row
-- per activity.
clock AS (SELECT max(landed_at) AS as_of FROM raw_pages),
today AS (SELECT CAST(timezone('America/New_York', as_of) AS DATE) AS d FROM clock),
p AS (
  SELECT * FROM projects
  QUALIFY row_number() OVER (PARTITION BY project_id ORDER BY synced_at DESC NULLS LAST, updated_at DESC NULLS LAST) = 1
),
u AS (
  SELECT * FROM users
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY synced_at DESC NULLS LAST, updated_at DESC NULLS LAST) = 1
),
lk0 AS (
  SELECT regexp_replace(activity_group, '^\s+|\s+$', '', 'g') AS activity_group,
         TRY_CAST(regexp_replace(ag_sort, '^\s+|\s+$', '', 'g') AS BIGINT) AS ag_sort,
         regexp_replace(activity, '^\s+|\s+$', '', 'g') AS activity,
         TRY_CAST(regexp_replace(activity_sort, '^\s+|\s+$', '', 'g') AS BIGINT) AS activity_sort,
         regexp_replace(tw_color, '^\s+|\s+$', '', 'g') AS tw_color
  FROM activity_groups
),
lk AS (
  SELECT * FROM lk0 WHERE activity IS NOT NULL AND activity <> ''
  QUALIFY row_number() OVER (PARTITION BY activity ORDER BY ag_sort NULLS LAST, activity_sort NULLS LAST,
                                                          activity_group NULLS LAST, tw_color NULLS LAST) = 1
),
roll AS (
  SELECT t.task_id,
         CASE WHEN par.task_id IS NOT NULL THEN par.task_id ELSE t.task_id END AS rollup_task_id,
         CASE WHEN par.task_id IS NOT NULL THEN par.name ELSE t.name END AS rollup_task_name
  FROM tasks t LEFT JOIN tasks par ON par.task_id = t.parent_task_id
),
detail AS (
  SELECT tl.timelog_id, tl.log_date,
         tl.log_date - CAST(dayofweek(tl.log_date) AS INTEGER) AS week_start,
         CAST(date_trunc('month', tl.log_date) AS DATE) AS log_month,
         tl.user_id, w.first_name AS user_name,
         p.project_id, p.name AS project_name, p.company_id, p.client_name, p.category_name,
         tl.task_id, tk.name AS task_name, r.rollup_task_id, r.rollup_task_name, tk.activity,
         CASE WHEN tl.task_id = 9900001 THEN 'PTO'
              WHEN tk.activity IS NOT NULL THEN lk.activity_group
              WHEN p.company_id = 7700001 THEN 'Internal' ELSE 'Missing' END AS activity_group,
         CASE WHEN tl.task_id = 9900001 THEN 970
              WHEN tk.activity IS NOT NULL THEN lk.ag_sort
              WHEN p.company_id = 7700001 THEN 980 ELSE 999 END AS ag_sort,
         CASE WHEN tl.task_id = 9900001 THEN 970
              WHEN tk.activity IS NOT NULL THEN lk.activity_sort
              WHEN p.company_id = 7700001 THEN 980 ELSE 999 END AS activity_sort,
         CASE WHEN tl.task_id = 9900001 THEN NULL
              WHEN tk.activity IS NOT NULL THEN lk.tw_color END AS color,
         tl.minutes, tl.hours, tl.minutes / 60 AS hours_exact, tl.is_billable,
         CASE WHEN tl.is_billable THEN 'Billable' WHEN NOT tl.is_billable THEN 'Non-billable' ELSE 'Unknown' END AS billable_status,
         tl.billable_rate,
         CASE WHEN tl.is_billable AND tl.billable_rate IS NOT NULL THEN tl.minutes / 60 * tl.billable_rate END AS billable_amount,
         CASE WHEN tl.task_id IS NULL THEN 'no task' WHEN tk.task_id IS NULL THEN 'task missing' ELSE 'task found' END AS task_join_status,
         tk.estimate_minutes,
         timezone('America/New_York', tl.created_at) AS created_at_local,
         timezone('America/New_York', tl.updated_at) AS updated_at_local
  FROM timelogs tl
  LEFT JOIN p ON p.project_id = tl.project_id
  LEFT JOIN u w ON w.user_id = tl.user_id
  LEFT JOIN tasks tk ON tk.task_id = tl.task_id
  LEFT JOIN roll r ON r.task_id = tk.task_id
  LEFT JOIN lk ON lk.activity = tk.activity
),
has_time AS (
  SELECT t.task_id, EXISTS (SELECT 1 FROM timelogs x WHERE x.task_id = t.task_id AND x.minutes > 0) AS has_time_logged
  FROM tasks t
),
names AS (
  SELECT t.task_id,
         (SELECT string_agg(n, ', ' ORDER BY n) FROM (
            SELECT uu.full_name AS n FROM unnest(t.assignee_user_ids) AS a(id) JOIN u uu ON uu.user_id = a.id
            WHERE uu.full_name IS NOT NULL) s) AS assignee_names
  FROM tasks t
),
po AS (SELECT p.*, o.full_name AS owner_name FROM p LEFT JOIN u o ON o.user_id = p.owner_id)
