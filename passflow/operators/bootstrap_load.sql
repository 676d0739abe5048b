WITH
seed_roles(role_id, role_name) AS (VALUES (1, 'Initiator'), (2, 'Approver'), (3, 'Security'), (4, 'Administrator')),
seed_types(pass_type_id, pass_type_name) AS (VALUES (1, 'Employee'), (2, 'Visitor'), (3, 'Temporary')),
seed_statuses(status_id, status_code, status_name) AS (
  VALUES (1, 'CREATED', 'Created'), (2, 'IN_REVIEW', 'In Review'), (3, 'APPROVED', 'Approved'),
         (4, 'REJECTED', 'Rejected'), (5, 'COMPLETED', 'Completed'), (6, 'CANCELLED', 'Cancelled')
),
new_roles AS (
  SELECT * FROM seed_roles s
  WHERE s.role_id NOT IN (SELECT role_id FROM user_role WHERE role_id IS NOT NULL)
    AND s.role_name NOT IN (SELECT role_name FROM user_role WHERE role_name IS NOT NULL)
),
new_types AS (
  SELECT * FROM seed_types s
  WHERE s.pass_type_id NOT IN (SELECT pass_type_id FROM pass_type WHERE pass_type_id IS NOT NULL)
    AND s.pass_type_name NOT IN (SELECT pass_type_name FROM pass_type WHERE pass_type_name IS NOT NULL)
),
new_statuses AS (
  SELECT * FROM seed_statuses s
  WHERE s.status_id NOT IN (SELECT status_id FROM status WHERE status_id IS NOT NULL)
    AND s.status_code NOT IN (SELECT status_code FROM status WHERE status_code IS NOT NULL)
    AND s.status_name NOT IN (SELECT status_name FROM status WHERE status_name IS NOT NULL)
),
roles AS (SELECT role_name, min(role_id) AS role_id FROM (SELECT role_id, role_name FROM user_role UNION ALL SELECT * FROM new_roles) GROUP BY role_name),
types AS (SELECT pass_type_name, min(pass_type_id) AS pass_type_id FROM (SELECT pass_type_id, pass_type_name FROM pass_type UNION ALL SELECT * FROM new_types) GROUP BY pass_type_name),
codes AS (SELECT status_code, min(status_id) AS status_id FROM (SELECT status_id, status_code FROM status UNION ALL SELECT status_id, status_code FROM new_statuses) GROUP BY status_code),
ub AS (SELECT DISTINCT ON (batch_seq) * FROM user_intake ORDER BY batch_seq),
users_ok AS (
  SELECT ub.batch_seq, ub.email FROM ub JOIN roles r ON r.role_name = ub.role_name
  WHERE ub.full_name IS NOT NULL AND ub.email IS NOT NULL
    AND length(rtrim(ub.full_name, ' ')) <= 150 AND length(rtrim(ub.email, ' ')) <= 255
    AND ub.email NOT IN (SELECT email FROM app_user WHERE email IS NOT NULL)
),
new_users AS (SELECT DISTINCT ON (email) * FROM users_ok ORDER BY email, batch_seq),
users AS (
  SELECT email, min(user_id) AS user_id FROM (
    SELECT user_id, email FROM app_user
    UNION ALL SELECT (SELECT coalesce(max(user_id), 0) FROM app_user) + batch_seq, email FROM new_users
  ) WHERE email IS NOT NULL GROUP BY email
),
rb AS (SELECT DISTINCT ON (batch_seq) * FROM request_intake ORDER BY batch_seq),
requests_ok AS (
  SELECT rb.batch_seq, substring(rb.request_number, 1, 30) AS request_number FROM rb
  JOIN types t ON t.pass_type_name = rb.pass_type_name
  JOIN users u ON u.email = rb.initiator_email
  JOIN codes s ON s.status_code = rb.status_code
  WHERE rb.request_number IS NOT NULL AND rb.visitor_full_name IS NOT NULL AND rb.visit_date IS NOT NULL
    AND rb.created_at IS NOT NULL AND rb.updated_at IS NOT NULL
    AND length(rtrim(rb.request_number, ' ')) <= 30 AND length(rtrim(rb.visitor_full_name, ' ')) <= 150
    AND coalesce(length(rtrim(rb.visitor_document, ' ')), 0) <= 100
    AND NOT (rb.status_code = 'REJECTED' AND (rb.rejection_reason IS NULL OR trim(rb.rejection_reason, ' ') = ''))
    AND substring(rb.request_number, 1, 30) NOT IN (SELECT request_number FROM pass_request WHERE request_number IS NOT NULL)
),
new_requests AS (SELECT DISTINCT ON (request_number) * FROM requests_ok ORDER BY request_number, batch_seq),
single AS (
  SELECT request_number, min(request_id) AS request_id FROM (
    SELECT request_id, request_number FROM pass_request
    UNION ALL SELECT (SELECT coalesce(max(request_id), 0) FROM pass_request) + batch_seq, request_number FROM new_requests
  ) WHERE request_number IS NOT NULL GROUP BY request_number HAVING count(*) = 1
),
hb AS (SELECT DISTINCT ON (batch_seq) * FROM history_intake ORDER BY batch_seq),
history_ok AS (
  SELECT hb.batch_seq, q.request_id, t.status_id AS to_status_id, hb.changed_at
  FROM hb
  JOIN single q ON q.request_number = hb.request_number
  JOIN codes t ON t.status_code = hb.to_status_code
  JOIN users u ON u.email = hb.actor_email
  LEFT JOIN codes f ON f.status_code = hb.from_status_code
  WHERE hb.from_status_code IS NULL OR f.status_id IS NOT NULL
),
new_history AS (
  SELECT DISTINCT request_id, to_status_id, changed_at FROM history_ok h
  WHERE NOT EXISTS (SELECT 1 FROM request_status_history x
                    WHERE x.request_id = h.request_id AND x.to_status_id = h.to_status_id AND x.changed_at = h.changed_at)
),
counts(table_name, rows_before, rows_inserted) AS (
  SELECT 'user_role', (SELECT count(*) FROM user_role), (SELECT count(*) FROM new_roles)
  UNION ALL SELECT 'pass_type', (SELECT count(*) FROM pass_type), (SELECT count(*) FROM new_types)
  UNION ALL SELECT 'status', (SELECT count(*) FROM status), (SELECT count(*) FROM new_statuses)
  UNION ALL SELECT 'app_user', (SELECT count(*) FROM app_user), (SELECT count(*) FROM new_users)
  UNION ALL SELECT 'pass_request', (SELECT count(*) FROM pass_request), (SELECT count(*) FROM new_requests)
  UNION ALL SELECT 'request_status_history', (SELECT count(*) FROM request_status_history), (SELECT count(*) FROM new_history)
)
SELECT table_name, rows_before::BIGINT AS rows_before, rows_inserted::BIGINT AS rows_inserted,
       (rows_before + rows_inserted)::BIGINT AS rows_after
FROM counts
