WITH b AS (SELECT DISTINCT ON (batch_seq) * FROM history_intake ORDER BY batch_seq),
single AS (SELECT request_number FROM pass_request WHERE request_number IS NOT NULL GROUP BY request_number HAVING count(*) = 1),
v AS (
  SELECT batch_seq, 'NOT_NULL' AS rule, 'request_number' AS column_name FROM b WHERE request_number IS NULL
  UNION ALL SELECT batch_seq, 'NOT_NULL', 'to_status_code' FROM b WHERE to_status_code IS NULL
  UNION ALL SELECT batch_seq, 'NOT_NULL', 'actor_email' FROM b WHERE actor_email IS NULL
  UNION ALL SELECT batch_seq, 'NOT_NULL', 'changed_at' FROM b WHERE changed_at IS NULL
  UNION ALL SELECT batch_seq, 'UNRESOLVED', 'request_number' FROM b
  WHERE request_number IS NOT NULL AND request_number NOT IN (SELECT request_number FROM single)
  UNION ALL SELECT batch_seq, 'UNRESOLVED', 'from_status_code' FROM b
  WHERE from_status_code IS NOT NULL AND from_status_code NOT IN (SELECT status_code FROM status WHERE status_code IS NOT NULL)
  UNION ALL SELECT batch_seq, 'UNRESOLVED', 'to_status_code' FROM b
  WHERE to_status_code IS NOT NULL AND to_status_code NOT IN (SELECT status_code FROM status WHERE status_code IS NOT NULL)
  UNION ALL SELECT batch_seq, 'UNRESOLVED', 'actor_email' FROM b
  WHERE actor_email IS NOT NULL AND actor_email NOT IN (SELECT email FROM app_user WHERE email IS NOT NULL)
)
SELECT * FROM v
