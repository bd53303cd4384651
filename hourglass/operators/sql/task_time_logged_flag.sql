SELECT task_id, has_time_logged FROM has_time
