SELECT * EXCLUDE (insert_id) FROM current_metrics
