SELECT 'app_user' AS table_name, user_id AS row_id, 'role_id' AS column_name, role_id AS missing_value
FROM app_user WHERE role_id IS NOT NULL AND role_id NOT IN (SELECT role_id FROM user_role WHERE role_id IS NOT NULL)
UNION ALL SELECT 'pass_request', request_id, 'pass_type_id', pass_type_id FROM pass_request
WHERE pass_type_id IS NOT NULL AND pass_type_id NOT IN (SELECT pass_type_id FROM pass_type WHERE pass_type_id IS NOT NULL)
UNION ALL SELECT 'pass_request', request_id, 'initiator_id', initiator_id FROM pass_request
WHERE initiator_id IS NOT NULL AND initiator_id NOT IN (SELECT user_id FROM app_user WHERE user_id IS NOT NULL)
UNION ALL SELECT 'pass_request', request_id, 'current_status_id', current_status_id FROM pass_request
WHERE current_status_id IS NOT NULL AND current_status_id NOT IN (SELECT status_id FROM status WHERE status_id IS NOT NULL)
UNION ALL SELECT 'request_status_history', history_id, 'request_id', request_id FROM request_status_history
WHERE request_id IS NOT NULL AND request_id NOT IN (SELECT request_id FROM pass_request WHERE request_id IS NOT NULL)
UNION ALL SELECT 'request_status_history', history_id, 'from_status_id', from_status_id FROM request_status_history
WHERE from_status_id IS NOT NULL AND from_status_id NOT IN (SELECT status_id FROM status WHERE status_id IS NOT NULL)
UNION ALL SELECT 'request_status_history', history_id, 'to_status_id', to_status_id FROM request_status_history
WHERE to_status_id IS NOT NULL AND to_status_id NOT IN (SELECT status_id FROM status WHERE status_id IS NOT NULL)
UNION ALL SELECT 'request_status_history', history_id, 'changed_by_user_id', changed_by_user_id FROM request_status_history
WHERE changed_by_user_id IS NOT NULL AND changed_by_user_id NOT IN (SELECT user_id FROM app_user WHERE user_id IS NOT NULL)
