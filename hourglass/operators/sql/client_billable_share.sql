SELECT user_id, sum(total_hours) AS total_hours, sum(client_billable_hours) AS client_billable_hours,
       CASE WHEN sum(total_hours) <> 0 THEN sum(client_billable_hours) / sum(total_hours) END AS billable_share,
       CASE WHEN sum(total_hours) - sum(pto_hours) <> 0
            THEN sum(client_billable_hours) / (sum(total_hours) - sum(pto_hours)) END AS excluding_pto_share
FROM (@user_daily_time_split@) s
GROUP BY user_id
