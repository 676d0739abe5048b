WITH last AS (SELECT DISTINCT ON (request_number) * FROM request_intake WHERE request_number IS NOT NULL ORDER BY request_number, batch_seq DESC),
stored AS (
  SELECT p.*, t.pass_type_name, u.email AS initiator_email, s.status_code, count(*) OVER (PARTITION BY request_number) AS holders
  FROM pass_request p
  LEFT JOIN (SELECT pass_type_id, min(pass_type_name) AS pass_type_name FROM pass_type GROUP BY 1) t ON t.pass_type_id = p.pass_type_id
  LEFT JOIN (SELECT user_id, min(email) AS email FROM app_user GROUP BY 1) u ON u.user_id = p.initiator_id
  LEFT JOIN (SELECT status_id, min(status_code) AS status_code FROM status GROUP BY 1) s ON s.status_id = p.current_status_id
),
judged AS (
  SELECT DISTINCT l.request_number, l.batch_seq, o.holders, CASE WHEN o.holders = 1 THEN list_filter([
    CASE WHEN l.comment IS DISTINCT FROM o.comment THEN 'comment' END,
    CASE WHEN l.created_at IS DISTINCT FROM o.created_at THEN 'created_at' END,
    CASE WHEN l.initiator_email IS DISTINCT FROM o.initiator_email THEN 'initiator_email' END,
    CASE WHEN l.pass_type_name IS DISTINCT FROM o.pass_type_name THEN 'pass_type_name' END,
    CASE WHEN l.rejection_reason IS DISTINCT FROM o.rejection_reason THEN 'rejection_reason' END,
    CASE WHEN l.status_code IS DISTINCT FROM o.status_code THEN 'status_code' END,
    CASE WHEN l.updated_at IS DISTINCT FROM o.updated_at THEN 'updated_at' END,
    CASE WHEN l.visit_date IS DISTINCT FROM o.visit_date THEN 'visit_date' END,
    CASE WHEN l.visitor_document IS DISTINCT FROM o.visitor_document THEN 'visitor_document' END,
    CASE WHEN l.visitor_full_name IS DISTINCT FROM o.visitor_full_name THEN 'visitor_full_name' END
  ], lambda c: c IS NOT NULL) ELSE [] END AS changed_fields
  FROM last l LEFT JOIN stored o ON o.request_number = l.request_number
)
SELECT request_number, batch_seq,
       CASE WHEN holders IS NULL THEN 'NEW' WHEN holders > 1 THEN 'REPEATED' WHEN len(changed_fields) > 0 THEN 'CHANGED' ELSE 'SAME' END AS outcome,
       changed_fields
FROM judged
