WITH wanted AS (
  SELECT r.request_number
  FROM pass_request r JOIN status s ON s.status_id = r.current_status_id
  WHERE s.status_code = 'REJECTED'
  ORDER BY r.request_id LIMIT 1
)
SELECT r.request_id, r.request_number, t.pass_type_name, r.visitor_full_name, r.visitor_document,
       r.visit_date, s.status_code AS current_status_code, s.status_name AS current_status_name,
       r.comment, r.rejection_reason, u.full_name AS initiator_name, u.email AS initiator_email,
       r.created_at, r.updated_at
FROM pass_request r
JOIN pass_type t ON t.pass_type_id = r.pass_type_id
JOIN status s ON s.status_id = r.current_status_id
JOIN app_user u ON u.user_id = r.initiator_id
WHERE r.request_number = (SELECT request_number FROM wanted)
