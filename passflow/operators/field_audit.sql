WITH e AS (SELECT DISTINCT ON (request_id) * FROM request_edit ORDER BY request_id, batch_seq DESC),
a AS (
  SELECT p.*, e.visitor_full_name AS n_name, e.visitor_document AS n_doc, e.visit_date AS n_date, e.comment AS n_comment
  FROM pass_request p
  JOIN e ON e.request_id = p.request_id
  LEFT JOIN status s ON s.status_id = p.current_status_id
  WHERE coalesce(s.status_code, '') <> 'COMPLETED'
),
d AS (
  SELECT request_id, 'visitor_full_name' AS field, visitor_full_name AS old_value, n_name AS new_value FROM a
  WHERE visitor_full_name IS DISTINCT FROM n_name
  UNION ALL SELECT request_id, 'visitor_document', visitor_document, n_doc FROM a WHERE visitor_document IS DISTINCT FROM n_doc
  UNION ALL SELECT request_id, 'visit_date', strftime(visit_date, '%Y-%m-%d'), strftime(n_date, '%Y-%m-%d') FROM a
  WHERE visit_date IS DISTINCT FROM n_date
  UNION ALL SELECT request_id, 'comment', comment, n_comment FROM a WHERE comment IS DISTINCT FROM n_comment
  UNION ALL SELECT request_id, 'updated_at', strftime(updated_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f'),
                   '2026-07-01 00:00:00.000000' FROM a
  WHERE updated_at IS DISTINCT FROM TIMESTAMPTZ '2026-07-01 00:00:00+00'
)
SELECT request_id, 'UPDATE' AS operation, field, old_value, new_value, TIMESTAMPTZ '2026-07-01 00:00:00+00' AS changed_at FROM d
