WITH e AS (SELECT DISTINCT ON (request_id) * FROM request_edit ORDER BY request_id, batch_seq DESC),
r AS (
  SELECT p.*, e.request_id IS NOT NULL AND coalesce(s.status_code, '') <> 'COMPLETED' AS apply,
         e.visitor_full_name AS n_name, e.visitor_document AS n_doc, e.visit_date AS n_date, e.comment AS n_comment
  FROM pass_request p
  LEFT JOIN e ON e.request_id = p.request_id
  LEFT JOIN status s ON s.status_id = p.current_status_id
)
SELECT request_id, request_number, pass_type_id, initiator_id, current_status_id,
       CASE WHEN apply THEN n_name ELSE visitor_full_name END AS visitor_full_name,
       CASE WHEN apply THEN n_doc ELSE visitor_document END AS visitor_document,
       CASE WHEN apply THEN n_date ELSE visit_date END AS visit_date,
       CASE WHEN apply THEN n_comment ELSE comment END AS comment,
       rejection_reason, created_at,
       CASE WHEN apply THEN TIMESTAMPTZ '2026-07-01 00:00:00+00' ELSE updated_at END AS updated_at
FROM r
