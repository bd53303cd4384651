SELECT tl.user_id, count(*) AS entries, round(sum(tl.hours), 1) AS hours, max(tl.log_date) AS last_log_date
FROM timelogs tl
WHERE NOT EXISTS (SELECT 1 FROM users x WHERE x.user_id = tl.user_id)
GROUP BY tl.user_id
