WITH b AS (SELECT DISTINCT ON (batch_seq) * FROM request_intake ORDER BY batch_seq),
users AS (SELECT email, min(user_id) AS user_id FROM app_user WHERE email IS NOT NULL GROUP BY email),
ok AS (
  SELECT b.* REPLACE (substring(b.request_number, 1, 30) AS request_number,
      substring(b.visitor_full_name, 1, 150) AS visitor_full_name, substring(b.visitor_document, 1, 100) AS visitor_document),
    t.pass_type_id, u.user_id AS initiator_id, s.status_id AS current_status_id
  FROM b
  JOIN (SELECT pass_type_name, min(pass_type_id) AS pass_type_id FROM pass_type GROUP BY pass_type_name) t ON t.pass_type_name = b.pass_type_name
  JOIN users u ON u.email = b.initiator_email
  JOIN (SELECT status_code, min(status_id) AS status_id FROM status GROUP BY status_code) s ON s.status_code = b.status_code
  WHERE b.request_number IS NOT NULL AND b.visitor_full_name IS NOT NULL AND b.visit_date IS NOT NULL
    AND b.created_at IS NOT NULL AND b.updated_at IS NOT NULL
    AND length(rtrim(b.request_number, ' ')) <= 30 AND length(rtrim(b.visitor_full_name, ' ')) <= 150
    AND coalesce(length(rtrim(b.visitor_document, ' ')), 0) <= 100
    AND NOT (b.status_code = 'REJECTED' AND (b.rejection_reason IS NULL OR trim(b.rejection_reason, ' ') = ''))
    AND substring(b.request_number, 1, 30) NOT IN (SELECT request_number FROM pass_request WHERE request_number IS NOT NULL)
),
first AS (SELECT DISTINCT ON (request_number) * FROM ok ORDER BY request_number, batch_seq)
SELECT (SELECT coalesce(max(request_id), 0) FROM pass_request) + batch_seq AS request_id,
       request_number, pass_type_id, initiator_id, current_status_id, visitor_full_name, visitor_document,
       visit_date, comment, rejection_reason, created_at, updated_at
FROM first
