WITH b AS (
  SELECT today.d AS d, CAST(dayofweek(today.d) AS INTEGER) AS today_order,
         today.d - CAST(dayofweek(today.d) AS INTEGER) AS current_week,
         CAST(date_trunc('quarter', today.d) - INTERVAL 3 MONTH AS DATE) AS pq
  FROM today
),
bounds AS (SELECT *, pq - CAST(dayofweek(pq) AS INTEGER) AS first_week FROM b),
um AS (@_user_minimums_rows@),
umg AS (SELECT user_id, user_rate, daily_billable_hours, count(*) AS copies FROM um GROUP BY ALL),
weeks AS (
  SELECT CAST(w AS DATE) AS week_start FROM bounds, unnest(generate_series(first_week, current_week, INTERVAL 7 DAY)) AS g(w)
),
cells AS (
  SELECT umg.user_id, umg.user_rate, umg.daily_billable_hours, umg.copies, weeks.week_start, wd.weekday
  FROM umg, weeks, (SELECT unnest([1, 2, 3, 4, 5]) AS weekday) wd
),
actual AS (@user_daily_billable_hours@),
shown AS (
  SELECT c.*,
         c.week_start < bounds.current_week OR c.weekday < bounds.today_order AS is_actual,
         CASE WHEN c.week_start < bounds.current_week OR c.weekday < bounds.today_order THEN COALESCE(a.hours, 0)
              ELSE c.daily_billable_hours END AS h,
         CASE WHEN c.week_start < bounds.current_week OR c.weekday < bounds.today_order THEN COALESCE(a.revenue, 0)
              ELSE c.daily_billable_hours * c.user_rate END AS r
  FROM cells c CROSS JOIN bounds
  LEFT JOIN actual a ON a.user_id = c.user_id AND a.week_start = c.week_start AND a.weekday = c.weekday
),
with_week AS (
  SELECT *, sum(CASE WHEN weekday <= 4 THEN h END) OVER (PARTITION BY user_id, user_rate, daily_billable_hours, week_start) AS mt_h,
            sum(CASE WHEN weekday <= 4 THEN r END) OVER (PARTITION BY user_id, user_rate, daily_billable_hours, week_start) AS mt_r
  FROM shown
)
SELECT user_id, user_rate, daily_billable_hours, week_start, CAST(weekday AS INTEGER) AS weekday,
       CASE WHEN is_actual THEN 'actual' WHEN weekday <= 4 THEN 'minimum' ELSE 'plug' END AS bucket_type,
       CASE WHEN NOT is_actual AND weekday = 5 THEN
            CASE WHEN daily_billable_hours IS NOT NULL THEN greatest(daily_billable_hours * 5 - mt_h, 0) END
            ELSE h END AS hours,
       CASE WHEN NOT is_actual AND weekday = 5 THEN
            CASE WHEN daily_billable_hours IS NOT NULL AND user_rate IS NOT NULL
                 THEN greatest(daily_billable_hours * 5 * user_rate - mt_r, 0) END
            ELSE r END AS revenue,
       CASE WHEN daily_billable_hours <> 0 THEN
            (CASE WHEN NOT is_actual AND weekday = 5 THEN
                  CASE WHEN daily_billable_hours IS NOT NULL THEN greatest(daily_billable_hours * 5 - mt_h, 0) END
                  ELSE h END) / daily_billable_hours END AS pct_of_min
FROM with_week, range(copies) AS k(copy)
