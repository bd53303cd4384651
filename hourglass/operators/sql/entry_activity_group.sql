SELECT timelog_id, activity, activity_group, ag_sort, activity_sort, color FROM detail
