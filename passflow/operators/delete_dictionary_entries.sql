WITH uses AS (
  SELECT 'user_role' AS table_name, 'app_user.role_id' AS referring_column, role_id AS row_id FROM app_user
  UNION ALL SELECT 'user_role', 'transition_rule.role_id', role_id FROM transition_rule
  UNION ALL SELECT 'pass_type', 'pass_request.pass_type_id', pass_type_id FROM pass_request
  UNION ALL SELECT 'status', 'pass_request.current_status_id', current_status_id FROM pass_request
  UNION ALL SELECT 'status', 'request_status_history.from_status_id', from_status_id FROM request_status_history
  UNION ALL SELECT 'status', 'request_status_history.to_status_id', to_status_id FROM request_status_history
  UNION ALL SELECT 'status', 'transition_rule.from_status_id', from_status_id FROM transition_rule
  UNION ALL SELECT 'status', 'transition_rule.to_status_id', to_status_id FROM transition_rule
),
entries AS (
  SELECT 'user_role' AS table_name, role_id AS row_id FROM user_role
  UNION SELECT 'pass_type', pass_type_id FROM pass_type
  UNION SELECT 'status', status_id FROM status
),
columns_of AS (SELECT DISTINCT table_name, referring_column FROM uses)
SELECT e.table_name, e.row_id, c.referring_column,
       (SELECT count(*) FROM uses u WHERE u.referring_column = c.referring_column AND u.row_id = e.row_id) AS referring_rows,
       NOT EXISTS (SELECT 1 FROM uses u WHERE u.table_name = e.table_name AND u.row_id = e.row_id) AS deleted
FROM entries e JOIN columns_of c ON c.table_name = e.table_name
