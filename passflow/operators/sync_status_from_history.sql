WITH ranked AS (
  SELECT request_id, to_status_id,
         row_number() OVER (PARTITION BY request_id ORDER BY changed_at DESC, history_id DESC) AS rn
  FROM request_status_history
)
SELECT p.request_id, p.current_status_id AS old_status_id, h.to_status_id AS new_status_id
FROM pass_request p JOIN ranked h ON h.request_id = p.request_id AND h.rn = 1
WHERE p.current_status_id IS DISTINCT FROM h.to_status_id AND h.to_status_id IS NOT NULL
