SELECT tl.timelog_id, w.first_name AS user_name, lb.full_name AS logged_by_name, eb.full_name AS edited_by_name
FROM timelogs tl
LEFT JOIN u w ON w.user_id = tl.user_id
LEFT JOIN u lb ON lb.user_id = tl.logged_by_user_id
LEFT JOIN u eb ON eb.user_id = tl.edited_by_user_id
