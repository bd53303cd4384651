SELECT client_name, log_month, hours, revenue, cost, uncosted_hours, revenue - cost AS margin,
       CASE WHEN revenue <> 0 THEN (revenue - cost) / revenue END AS margin_share
FROM (
  SELECT p.client_name, CAST(date_trunc('month', tl.log_date) AS DATE) AS log_month,
         sum(COALESCE(tl.minutes, 0) / 60) AS hours,
         sum(CASE WHEN tl.is_billable THEN COALESCE(tl.minutes / 60 * tl.billable_rate, 0) ELSE 0 END) AS revenue,
         sum(COALESCE(tl.minutes / 60 * COALESCE(tl.cost_rate, u.user_cost), 0)) AS cost,
         sum(CASE WHEN COALESCE(tl.cost_rate, u.user_cost) IS NULL THEN COALESCE(tl.minutes, 0) / 60 ELSE 0 END) AS uncosted_hours
  FROM timelogs tl JOIN p ON p.project_id = tl.project_id LEFT JOIN u ON u.user_id = tl.user_id
  WHERE p.client_name IS NOT NULL AND p.company_id IS DISTINCT FROM 7700001
  GROUP BY ALL
)
