WITH changes AS (
  SELECT i.request_number, i.to_status_code, s.status_id, i.changed_at, min(i.received_at) AS received_at
  FROM history_intake i JOIN (SELECT status_code, min(status_id) AS status_id FROM status GROUP BY status_code) s ON s.status_code = i.to_status_code
  WHERE i.request_number IS NOT NULL
  GROUP BY ALL
),
stages AS (
  SELECT *, greatest(received_at, changed_at + CASE to_status_code
    WHEN 'CREATED' THEN INTERVAL 24 HOUR WHEN 'IN_REVIEW' THEN INTERVAL 48 HOUR WHEN 'APPROVED' THEN INTERVAL 168 HOUR END) AS alert_at
  FROM changes WHERE to_status_code IN ('CREATED', 'IN_REVIEW', 'APPROVED')
)
SELECT request_number, to_status_code AS status_code, changed_at AS stage_start, alert_at
FROM stages s
WHERE alert_at < (SELECT max(received_at) FROM history_intake)
  AND NOT EXISTS (
    SELECT 1 FROM changes c
    WHERE c.request_number = s.request_number AND c.received_at <= s.alert_at AND (c.changed_at, c.status_id) > (s.changed_at, s.status_id))
  AND NOT EXISTS (
    SELECT 1 FROM pass_request r JOIN request_status_history h ON h.request_id = r.request_id
    WHERE r.request_number = s.request_number AND h.changed_at <= s.alert_at AND (h.changed_at, h.to_status_id) > (s.changed_at, s.status_id))
