SELECT r.request_number, t.pass_type_name, r.visitor_full_name, r.visit_date,
       s.status_code AS current_status_code, s.status_name AS current_status_name,
       u.full_name AS initiator_name, r.created_at
FROM pass_request r
JOIN pass_type t ON t.pass_type_id = r.pass_type_id
JOIN status s ON s.status_id = r.current_status_id
JOIN app_user u ON u.user_id = r.initiator_id
ORDER BY r.created_at DESC, r.request_id
