SELECT h.history_id, r.request_number, fs.status_name AS from_status, ts.status_name AS to_status, h.changed_at
FROM request_status_history h
JOIN pass_request r ON r.request_id = h.request_id
LEFT JOIN status fs ON fs.status_id = h.from_status_id
LEFT JOIN status ts ON ts.status_id = h.to_status_id
ORDER BY h.changed_at DESC, h.history_id DESC
