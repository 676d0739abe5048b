SELECT r.request_id, r.request_number, r.visitor_full_name, s.status_code AS current_status,
       r.visit_date, r.created_at
FROM pass_request r JOIN status s ON s.status_id = r.current_status_id
WHERE s.status_code NOT IN ('COMPLETED', 'CANCELLED')
ORDER BY r.visit_date, r.created_at, r.request_id
