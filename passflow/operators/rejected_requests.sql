SELECT r.request_id, r.request_number, r.visitor_full_name, r.visit_date, r.rejection_reason,
       u.full_name AS initiator_name, r.updated_at
FROM pass_request r
JOIN status s ON s.status_id = r.current_status_id
JOIN app_user u ON u.user_id = r.initiator_id
WHERE s.status_code = 'REJECTED'
ORDER BY r.updated_at DESC, r.request_id
