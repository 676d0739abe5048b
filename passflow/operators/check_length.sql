SELECT 'user_role' AS table_name, role_id AS row_id, 'role_name' AS column_name, length(role_name)::INTEGER AS value_length
FROM user_role WHERE length(rtrim(role_name, ' ')) > 50
UNION ALL SELECT 'pass_type', pass_type_id, 'pass_type_name', length(pass_type_name)::INTEGER
FROM pass_type WHERE length(rtrim(pass_type_name, ' ')) > 50
UNION ALL SELECT 'status', status_id, 'status_code', length(status_code)::INTEGER
FROM status WHERE length(rtrim(status_code, ' ')) > 30
UNION ALL SELECT 'status', status_id, 'status_name', length(status_name)::INTEGER
FROM status WHERE length(rtrim(status_name, ' ')) > 100
UNION ALL SELECT 'app_user', user_id, 'full_name', length(full_name)::INTEGER
FROM app_user WHERE length(rtrim(full_name, ' ')) > 150
UNION ALL SELECT 'app_user', user_id, 'email', length(email)::INTEGER
FROM app_user WHERE length(rtrim(email, ' ')) > 255
UNION ALL SELECT 'pass_request', request_id, 'request_number', length(request_number)::INTEGER
FROM pass_request WHERE length(rtrim(request_number, ' ')) > 30
UNION ALL SELECT 'pass_request', request_id, 'visitor_full_name', length(visitor_full_name)::INTEGER
FROM pass_request WHERE length(rtrim(visitor_full_name, ' ')) > 150
UNION ALL SELECT 'pass_request', request_id, 'visitor_document', length(visitor_document)::INTEGER
FROM pass_request WHERE length(rtrim(visitor_document, ' ')) > 100
