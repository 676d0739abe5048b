SELECT e.batch_seq, e.request_id, e.edited_at
FROM request_edit e
WHERE e.request_id IN (
  SELECT p.request_id FROM pass_request p JOIN status s ON s.status_id = p.current_status_id
  WHERE s.status_code = 'COMPLETED'
)
