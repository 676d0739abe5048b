WITH wanted AS (
  SELECT r.request_number
  FROM pass_request r JOIN status s ON s.status_id = r.current_status_id
  WHERE s.status_code = 'COMPLETED'
  ORDER BY r.request_id LIMIT 1
), req AS (
  SELECT DISTINCT request_id, request_number FROM pass_request
  WHERE request_number = (SELECT request_number FROM wanted)
)
SELECT h.history_id, req.request_number, fs.status_code AS from_status_code, fs.status_name AS from_status_name,
       ts.status_code AS to_status_code, ts.status_name AS to_status_name, u.full_name AS changed_by,
       h.comment, h.changed_at
FROM request_status_history h
JOIN req ON req.request_id = h.request_id
LEFT JOIN status fs ON fs.status_id = h.from_status_id
JOIN status ts ON ts.status_id = h.to_status_id
JOIN app_user u ON u.user_id = h.changed_by_user_id
ORDER BY h.changed_at, h.history_id
