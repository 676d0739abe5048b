SELECT h.history_id, h.request_id, h.changed_by_user_id, h.changed_at
FROM request_status_history h
WHERE h.changed_by_user_id IN (SELECT user_id FROM app_user WHERE NOT is_active)
