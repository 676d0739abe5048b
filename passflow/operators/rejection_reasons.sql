SELECT r.request_id, r.request_number, r.visitor_full_name, r.rejection_reason
FROM pass_request r JOIN status s ON s.status_id = r.current_status_id
WHERE s.status_code = 'REJECTED'
