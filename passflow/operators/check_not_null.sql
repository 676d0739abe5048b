SELECT 'app_user' AS table_name, user_id AS row_id, c.column_name
FROM app_user, (VALUES ('user_id'), ('full_name'), ('email'), ('role_id'), ('is_active'), ('created_at')) c(column_name)
WHERE (c.column_name = 'user_id' AND user_id IS NULL) OR (c.column_name = 'full_name' AND full_name IS NULL)
   OR (c.column_name = 'email' AND email IS NULL) OR (c.column_name = 'role_id' AND role_id IS NULL)
   OR (c.column_name = 'is_active' AND is_active IS NULL) OR (c.column_name = 'created_at' AND created_at IS NULL)
UNION ALL
SELECT 'pass_request', request_id, c.column_name
FROM pass_request, (VALUES ('request_id'), ('request_number'), ('pass_type_id'), ('initiator_id'), ('current_status_id'),
                           ('visitor_full_name'), ('visit_date'), ('created_at'), ('updated_at')) c(column_name)
WHERE (c.column_name = 'request_id' AND request_id IS NULL) OR (c.column_name = 'request_number' AND request_number IS NULL)
   OR (c.column_name = 'pass_type_id' AND pass_type_id IS NULL) OR (c.column_name = 'initiator_id' AND initiator_id IS NULL)
   OR (c.column_name = 'current_status_id' AND current_status_id IS NULL)
   OR (c.column_name = 'visitor_full_name' AND visitor_full_name IS NULL)
   OR (c.column_name = 'visit_date' AND visit_date IS NULL) OR (c.column_name = 'created_at' AND created_at IS NULL)
   OR (c.column_name = 'updated_at' AND updated_at IS NULL)
UNION ALL
SELECT 'request_status_history', history_id, c.column_name
FROM request_status_history, (VALUES ('history_id'), ('request_id'), ('to_status_id'), ('changed_by_user_id'), ('changed_at')) c(column_name)
WHERE (c.column_name = 'history_id' AND history_id IS NULL) OR (c.column_name = 'request_id' AND request_id IS NULL)
   OR (c.column_name = 'to_status_id' AND to_status_id IS NULL)
   OR (c.column_name = 'changed_by_user_id' AND changed_by_user_id IS NULL)
   OR (c.column_name = 'changed_at' AND changed_at IS NULL)
