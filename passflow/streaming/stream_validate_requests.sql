WITH b AS (SELECT DISTINCT ON (batch_seq) * FROM request_intake ORDER BY batch_seq),
v AS (
  SELECT batch_seq, 'NOT_NULL' AS rule FROM b
  WHERE request_number IS NULL OR pass_type_name IS NULL OR initiator_email IS NULL OR status_code IS NULL
     OR visitor_full_name IS NULL OR visit_date IS NULL OR created_at IS NULL OR updated_at IS NULL
  UNION ALL SELECT batch_seq, 'LENGTH' FROM b
  WHERE length(rtrim(request_number, ' ')) > 30 OR length(rtrim(visitor_full_name, ' ')) > 150
     OR length(rtrim(visitor_document, ' ')) > 100
  UNION ALL SELECT batch_seq, 'UNRESOLVED' FROM b
  WHERE (pass_type_name IS NOT NULL AND pass_type_name NOT IN (SELECT pass_type_name FROM pass_type WHERE pass_type_name IS NOT NULL))
     OR (initiator_email IS NOT NULL AND initiator_email NOT IN (SELECT email FROM app_user WHERE email IS NOT NULL))
     OR (status_code IS NOT NULL AND status_code NOT IN (SELECT status_code FROM status WHERE status_code IS NOT NULL))
  UNION ALL SELECT batch_seq, 'REJECTION_REASON' FROM b
  WHERE status_code = 'REJECTED' AND (rejection_reason IS NULL OR trim(rejection_reason, ' ') = '')
)
SELECT b.batch_seq, count(v.rule) = 0 AS accepted,
       coalesce(list_sort(list(DISTINCT v.rule) FILTER (WHERE v.rule IS NOT NULL)), []::VARCHAR[]) AS rules
FROM b LEFT JOIN v ON v.batch_seq = b.batch_seq
GROUP BY b.batch_seq
