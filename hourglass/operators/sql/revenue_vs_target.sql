SELECT user_id,
       sum(CASE WHEN bucket_type = 'actual' THEN hours ELSE 0 END) AS actual_hours,
       sum(CASE WHEN bucket_type = 'actual' THEN revenue ELSE 0 END) AS actual_revenue,
       sum(daily_billable_hours) AS target_hours,
       CASE WHEN sum(daily_billable_hours) <> 0
            THEN sum(CASE WHEN bucket_type = 'actual' THEN hours ELSE 0 END) / sum(daily_billable_hours) END AS hours_ratio,
       CASE WHEN sum(daily_billable_hours * user_rate) <> 0
            THEN sum(CASE WHEN bucket_type = 'actual' THEN revenue ELSE 0 END) / sum(daily_billable_hours * user_rate) END AS revenue_ratio
FROM (@_weekly_grid_rows@) g
GROUP BY user_id
