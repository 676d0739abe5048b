WITH pairs AS (
  SELECT 'user_role' AS table_name, 'role_id' AS column_name, CAST(role_id AS VARCHAR) AS v, role_id AS row_id FROM user_role
  UNION ALL SELECT 'user_role', 'role_name', role_name, role_id FROM user_role
  UNION ALL SELECT 'pass_type', 'pass_type_id', CAST(pass_type_id AS VARCHAR), pass_type_id FROM pass_type
  UNION ALL SELECT 'pass_type', 'pass_type_name', pass_type_name, pass_type_id FROM pass_type
  UNION ALL SELECT 'status', 'status_id', CAST(status_id AS VARCHAR), status_id FROM status
  UNION ALL SELECT 'status', 'status_code', status_code, status_id FROM status
  UNION ALL SELECT 'status', 'status_name', status_name, status_id FROM status
  UNION ALL SELECT 'app_user', 'user_id', CAST(user_id AS VARCHAR), user_id FROM app_user
  UNION ALL SELECT 'app_user', 'email', email, user_id FROM app_user
  UNION ALL SELECT 'pass_request', 'request_id', CAST(request_id AS VARCHAR), request_id FROM pass_request
  UNION ALL SELECT 'pass_request', 'request_number', request_number, request_id FROM pass_request
  UNION ALL SELECT 'request_status_history', 'history_id', CAST(history_id AS VARCHAR), history_id FROM request_status_history
), c AS (
  SELECT *, count(*) OVER (PARTITION BY table_name, column_name, v) AS n FROM pairs WHERE v IS NOT NULL
)
SELECT table_name, column_name, v AS clashing_value, row_id FROM c WHERE n > 1
