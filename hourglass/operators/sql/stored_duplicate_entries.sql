SELECT timelog_id, count(*) AS copies, count(DISTINCT t) = 1 AS identical, min(synced_at) AS first_synced_at,
       max(synced_at) AS last_synced_at, arg_max(log_date, struct_pack(s := synced_at, d := log_date)) AS log_date
FROM (SELECT timelogs AS t, * FROM timelogs) s
GROUP BY timelog_id
HAVING count(*) >= 2
