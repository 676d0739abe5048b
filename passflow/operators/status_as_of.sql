WITH ranked AS (
  SELECT request_id, to_status_id, changed_at,
         row_number() OVER (PARTITION BY request_id ORDER BY changed_at DESC, history_id DESC) AS rn
  FROM request_status_history
  WHERE changed_at <= TIMESTAMPTZ '2025-12-31 23:59:59.999999+00'
)
SELECT h.request_id, s.status_code, h.changed_at AS since
FROM ranked h LEFT JOIN status s ON s.status_id = h.to_status_id
WHERE h.rn = 1
