SELECT h.history_id, p.request_number, u.email AS initiator_email, s.status_code AS outcome,
       CASE WHEN s.status_code = 'REJECTED' THEN p.rejection_reason END AS rejection_reason, h.changed_at
FROM request_status_history h
JOIN status s ON s.status_id = h.to_status_id
JOIN pass_request p ON p.request_id = h.request_id
JOIN app_user u ON u.user_id = p.initiator_id
WHERE s.status_code IN ('APPROVED', 'REJECTED')
