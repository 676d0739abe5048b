WITH h AS (
  SELECT *, lead(changed_at) OVER (PARTITION BY request_id ORDER BY changed_at, history_id) AS next_changed_at
  FROM request_status_history
)
SELECT h.history_id, r.request_number, fs.status_code AS from_status, ts.status_code AS to_status,
       h.changed_at, h.next_changed_at
FROM h
JOIN pass_request r ON r.request_id = h.request_id
JOIN status ts ON ts.status_id = h.to_status_id
LEFT JOIN status fs ON fs.status_id = h.from_status_id
ORDER BY r.request_number, h.changed_at, h.history_id
