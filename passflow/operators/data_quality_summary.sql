SELECT 'check_not_null' AS check_name, (SELECT count(*) FROM (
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
))::BIGINT AS violations
UNION ALL
SELECT 'check_length' AS check_name, (SELECT count(*) FROM (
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
))::BIGINT AS violations
UNION ALL
SELECT 'check_unique' AS check_name, (SELECT count(*) FROM (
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
))::BIGINT AS violations
UNION ALL
SELECT 'check_foreign_keys' AS check_name, (SELECT count(*) FROM (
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
))::BIGINT AS violations
UNION ALL
SELECT 'check_rejection_reason' AS check_name, (SELECT count(*) FROM (
  SELECT r.request_id, r.request_number, r.rejection_reason
  FROM pass_request r
  WHERE r.current_status_id IN (SELECT status_id FROM status WHERE status_code = 'REJECTED')
    AND (r.rejection_reason IS NULL OR trim(r.rejection_reason, ' ') = '')
))::BIGINT AS violations
UNION ALL
SELECT 'illegal_transitions' AS check_name, (SELECT count(*) FROM (
  SELECT h.history_id, h.request_id, h.from_status_id, h.to_status_id
  FROM request_status_history h
  WHERE NOT EXISTS (SELECT 1 FROM transition_rule t
                    WHERE t.from_status_id IS NOT DISTINCT FROM h.from_status_id AND t.to_status_id = h.to_status_id)
))::BIGINT AS violations
UNION ALL
SELECT 'unauthorized_transitions' AS check_name, (SELECT count(*) FROM (
  SELECT h.history_id, h.request_id, h.changed_by_user_id, u.role_id AS actor_role_id, h.from_status_id, h.to_status_id
  FROM request_status_history h JOIN app_user u ON u.user_id = h.changed_by_user_id
  WHERE EXISTS (SELECT 1 FROM transition_rule t
                WHERE t.from_status_id IS NOT DISTINCT FROM h.from_status_id AND t.to_status_id = h.to_status_id)
    AND NOT EXISTS (SELECT 1 FROM transition_rule t
                    WHERE t.from_status_id IS NOT DISTINCT FROM h.from_status_id AND t.to_status_id = h.to_status_id
                      AND t.role_id IS NOT DISTINCT FROM u.role_id)
))::BIGINT AS violations
UNION ALL
SELECT 'status_drift' AS check_name, (SELECT count(*) FROM (
  WITH ranked AS (
    SELECT request_id, to_status_id,
           row_number() OVER (PARTITION BY request_id ORDER BY changed_at DESC, history_id DESC) AS rn
    FROM request_status_history
  )
  SELECT r.request_id, r.request_number,
         CASE WHEN h.request_id IS NULL THEN 'NO_HISTORY' ELSE 'MISMATCH' END AS drift,
         r.current_status_id, h.to_status_id AS latest_status_id
  FROM pass_request r LEFT JOIN ranked h ON h.request_id = r.request_id AND h.rn = 1
  WHERE h.request_id IS NULL OR r.current_status_id IS DISTINCT FROM h.to_status_id
))::BIGINT AS violations
UNION ALL
SELECT 'edits_after_completion' AS check_name, (SELECT count(*) FROM (
  WITH c AS (
    SELECT request_id, max(changed_at) AS completed_at FROM request_status_history
    WHERE to_status_id IN (SELECT status_id FROM status WHERE status_code = 'COMPLETED')
    GROUP BY request_id
  )
  SELECT r.request_id, r.request_number, c.completed_at, r.updated_at
  FROM pass_request r JOIN c ON c.request_id = r.request_id
  WHERE r.updated_at > c.completed_at
))::BIGINT AS violations
