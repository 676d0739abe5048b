WITH ranked AS (
  SELECT request_id, to_status_id, changed_at,
         row_number() OVER (PARTITION BY request_id ORDER BY changed_at DESC, history_id DESC) AS rn
  FROM request_status_history
)
SELECT r.request_id, r.request_number, cs.status_code AS current_status_in_request,
       ls.status_code AS latest_status_in_history, h.changed_at AS latest_history_changed_at
FROM pass_request r
JOIN ranked h ON h.request_id = r.request_id AND h.rn = 1
JOIN status cs ON cs.status_id = r.current_status_id
JOIN status ls ON ls.status_id = h.to_status_id
ORDER BY r.request_number, r.request_id
