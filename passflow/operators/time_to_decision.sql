WITH d AS (
  SELECT h.request_id, s.status_code, h.changed_at,
         row_number() OVER (PARTITION BY h.request_id ORDER BY h.changed_at, h.history_id) AS rn
  FROM request_status_history h JOIN status s ON s.status_id = h.to_status_id
  WHERE s.status_code IN ('APPROVED', 'REJECTED')
)
SELECT r.request_id, d.status_code AS decision, d.changed_at AS decided_at,
       (epoch_us(d.changed_at) - epoch_us(r.created_at)) / 3600000000.0 AS hours_to_decision
FROM pass_request r JOIN d ON d.request_id = r.request_id AND d.rn = 1
