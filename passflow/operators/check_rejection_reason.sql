SELECT r.request_id, r.request_number, r.rejection_reason
FROM pass_request r
WHERE r.current_status_id IN (SELECT status_id FROM status WHERE status_code = 'REJECTED')
  AND (r.rejection_reason IS NULL OR trim(r.rejection_reason, ' ') = '')
