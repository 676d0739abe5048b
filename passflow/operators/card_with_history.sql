WITH h AS (
  SELECT h.request_id,
         list({'history_id': h.history_id, 'from_status_code': fs.status_code, 'to_status_code': ts.status_code,
               'changed_by_user_id': h.changed_by_user_id, 'comment': h.comment, 'changed_at': h.changed_at}
              ORDER BY h.changed_at, h.history_id) AS history
  FROM request_status_history h
  LEFT JOIN status fs ON fs.status_id = h.from_status_id
  LEFT JOIN status ts ON ts.status_id = h.to_status_id
  GROUP BY h.request_id
)
SELECT p.request_id, p.request_number, t.pass_type_name, p.visitor_full_name, p.visitor_document, p.visit_date,
       s.status_code AS current_status_code, p.comment, p.rejection_reason, u.email AS initiator_email,
       p.created_at, p.updated_at, coalesce(h.history, []) AS history
FROM pass_request p
JOIN pass_type t ON t.pass_type_id = p.pass_type_id
JOIN status s ON s.status_id = p.current_status_id
JOIN app_user u ON u.user_id = p.initiator_id
LEFT JOIN h ON h.request_id = p.request_id
