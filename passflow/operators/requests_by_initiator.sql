SELECT u.full_name AS initiator_name, r.request_id, r.request_number, r.visitor_full_name, r.visit_date,
       s.status_code AS current_status, r.created_at
FROM pass_request r
JOIN app_user u ON u.user_id = r.initiator_id
JOIN status s ON s.status_id = r.current_status_id
WHERE u.email = 'front.desk@corp-alpha.example'
ORDER BY r.created_at DESC, r.request_id
