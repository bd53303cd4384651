SELECT task_id, assignee_names FROM names
