WITH h AS (
  SELECT CAST(date_trunc('week', CAST(h.changed_at AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS week_start,
         h.request_id, s.status_code
  FROM request_status_history h JOIN status s ON s.status_id = h.to_status_id
)
SELECT week_start,
       count(DISTINCT request_id) FILTER (WHERE status_code = 'CREATED')::BIGINT AS created,
       count(DISTINCT request_id) FILTER (WHERE status_code IN ('APPROVED', 'REJECTED'))::BIGINT AS decided,
       count(DISTINCT request_id) FILTER (WHERE status_code = 'COMPLETED')::BIGINT AS completed
FROM h
GROUP BY week_start
HAVING created + decided + completed > 0
