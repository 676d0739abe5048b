WITH viewer AS (
  SELECT user_id, role_id FROM app_user
  WHERE user_id = (SELECT min(user_id) FROM app_user WHERE role_id = 3)
)
SELECT r.request_id, r.request_number, r.visitor_full_name, r.visit_date, s.status_code AS current_status
FROM pass_request r JOIN status s ON s.status_id = r.current_status_id, viewer v
WHERE (v.role_id = 1 AND r.initiator_id = v.user_id)
   OR v.role_id IN (2, 4)
   OR (v.role_id = 3 AND s.status_code IN ('APPROVED', 'COMPLETED'))
