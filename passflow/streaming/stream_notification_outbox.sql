WITH d AS (
  SELECT DISTINCT request_number, to_status_code, changed_at FROM history_intake
  WHERE to_status_code IN ('APPROVED', 'REJECTED')
)
SELECT p.request_id, p.request_number, d.to_status_code AS outcome, d.changed_at, u.email AS initiator_email
FROM d
JOIN pass_request p ON p.request_number = d.request_number
JOIN app_user u ON u.user_id = p.initiator_id
