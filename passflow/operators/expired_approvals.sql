SELECT r.request_id, r.request_number, r.visit_date, (DATE '2026-07-01' - r.visit_date)::INTEGER AS days_overdue
FROM pass_request r JOIN status s ON s.status_id = r.current_status_id
WHERE s.status_code = 'APPROVED' AND r.visit_date < DATE '2026-07-01'
