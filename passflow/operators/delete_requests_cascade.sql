WITH doomed AS (
  SELECT DISTINCT p.request_id FROM pass_request p JOIN status s ON s.status_id = p.current_status_id
  WHERE s.status_code = 'CANCELLED' AND p.updated_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'
)
SELECT 'pass_request' AS table_name,
       (SELECT count(*) FROM pass_request WHERE request_id IN (SELECT request_id FROM doomed))::BIGINT AS rows_deleted,
       (SELECT count(*) FROM pass_request WHERE request_id IS NULL OR request_id NOT IN (SELECT request_id FROM doomed))::BIGINT AS rows_remaining
UNION ALL
SELECT 'request_status_history',
       (SELECT count(*) FROM request_status_history WHERE request_id IN (SELECT request_id FROM doomed))::BIGINT,
       (SELECT count(*) FROM request_status_history WHERE request_id IS NULL OR request_id NOT IN (SELECT request_id FROM doomed))::BIGINT
