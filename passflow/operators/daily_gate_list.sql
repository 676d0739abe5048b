SELECT r.request_id, r.request_number, r.visitor_full_name, r.visitor_document, t.pass_type_name
FROM pass_request r
JOIN status s ON s.status_id = r.current_status_id
JOIN pass_type t ON t.pass_type_id = r.pass_type_id
WHERE r.visit_date = DATE '2026-06-15' AND s.status_code = 'APPROVED'
ORDER BY r.visitor_full_name, r.request_id
