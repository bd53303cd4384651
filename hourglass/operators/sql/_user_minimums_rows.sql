SELECT u.user_id, u.full_name, u.user_rate, t.pto_day, t.min_bill / 5 AS daily_billable_hours
FROM user_targets t JOIN u ON u.user_id = t.tw_userid
WHERE u.is_deleted IS NOT TRUE
