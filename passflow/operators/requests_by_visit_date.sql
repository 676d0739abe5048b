SELECT r.request_id, r.request_number, r.visitor_full_name, t.pass_type_name,
       s.status_code AS current_status, u.full_name AS initiator_name
FROM pass_request r
JOIN pass_type t ON t.pass_type_id = r.pass_type_id
JOIN status s ON s.status_id = r.current_status_id
JOIN app_user u ON u.user_id = r.initiator_id
WHERE r.visit_date = DATE '2026-06-15'
ORDER BY r.request_number, r.request_id
