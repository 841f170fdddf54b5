SELECT * FROM current_statuses
