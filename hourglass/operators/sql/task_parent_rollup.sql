SELECT task_id, rollup_task_id, rollup_task_name FROM roll
