WITH b AS (SELECT DISTINCT ON (batch_seq) * FROM request_intake ORDER BY batch_seq),
v AS (
  SELECT batch_seq, 'NOT_NULL' AS rule, 'request_number' AS column_name FROM b WHERE request_number IS NULL
  UNION ALL SELECT batch_seq, 'NOT_NULL', 'pass_type_name' FROM b WHERE pass_type_name IS NULL
  UNION ALL SELECT batch_seq, 'NOT_NULL', 'initiator_email' FROM b WHERE initiator_email IS NULL
  UNION ALL SELECT batch_seq, 'NOT_NULL', 'status_code' FROM b WHERE status_code IS NULL
  UNION ALL SELECT batch_seq, 'NOT_NULL', 'visitor_full_name' FROM b WHERE visitor_full_name IS NULL
  UNION ALL SELECT batch_seq, 'NOT_NULL', 'visit_date' FROM b WHERE visit_date IS NULL
  UNION ALL SELECT batch_seq, 'NOT_NULL', 'created_at' FROM b WHERE created_at IS NULL
  UNION ALL SELECT batch_seq, 'NOT_NULL', 'updated_at' FROM b WHERE updated_at IS NULL
  UNION ALL SELECT batch_seq, 'LENGTH', 'request_number' FROM b WHERE length(rtrim(request_number, ' ')) > 30
  UNION ALL SELECT batch_seq, 'LENGTH', 'visitor_full_name' FROM b WHERE length(rtrim(visitor_full_name, ' ')) > 150
  UNION ALL SELECT batch_seq, 'LENGTH', 'visitor_document' FROM b WHERE length(rtrim(visitor_document, ' ')) > 100
  UNION ALL SELECT batch_seq, 'UNRESOLVED', 'pass_type_name' FROM b
  WHERE pass_type_name IS NOT NULL AND pass_type_name NOT IN (SELECT pass_type_name FROM pass_type WHERE pass_type_name IS NOT NULL)
  UNION ALL SELECT batch_seq, 'UNRESOLVED', 'initiator_email' FROM b
  WHERE initiator_email IS NOT NULL AND initiator_email NOT IN (SELECT email FROM app_user WHERE email IS NOT NULL)
  UNION ALL SELECT batch_seq, 'UNRESOLVED', 'status_code' FROM b
  WHERE status_code IS NOT NULL AND status_code NOT IN (SELECT status_code FROM status WHERE status_code IS NOT NULL)
  UNION ALL SELECT batch_seq, 'REJECTION_REASON', 'rejection_reason' FROM b
  WHERE status_code = 'REJECTED' AND (rejection_reason IS NULL OR trim(rejection_reason, ' ') = '')
)
SELECT * FROM v
