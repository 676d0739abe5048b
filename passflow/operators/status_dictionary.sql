SELECT status_id, status_code, status_name FROM status ORDER BY status_id
