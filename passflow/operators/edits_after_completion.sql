WITH c AS (
  SELECT request_id, max(changed_at) AS completed_at FROM request_status_history
  WHERE to_status_id IN (SELECT status_id FROM status WHERE status_code = 'COMPLETED')
  GROUP BY request_id
)
SELECT r.request_id, r.request_number, c.completed_at, r.updated_at
FROM pass_request r JOIN c ON c.request_id = r.request_id
WHERE r.updated_at > c.completed_at
