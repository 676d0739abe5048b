WITH stored AS (
  SELECT DISTINCT ON (request_id) * FROM pass_request
  WHERE coalesce(current_status_id NOT IN (SELECT status_id FROM status WHERE status_code = 'COMPLETED'), true)
  ORDER BY request_id, visitor_full_name NULLS FIRST, visitor_document NULLS FIRST, visit_date NULLS FIRST, comment NULLS FIRST
),
values_left AS (
  SELECT request_id, 0 AS step, NULL AS batch_seq, NULL::timestamptz AS edited_at, visitor_full_name, visitor_document, visit_date, comment FROM stored
  UNION ALL
  SELECT request_id, 1, batch_seq, edited_at, visitor_full_name, visitor_document, visit_date, comment
  FROM request_edit WHERE request_id IN (SELECT request_id FROM stored)
),
chained AS (
  SELECT *, lag(visitor_full_name) OVER w AS old_name, lag(visitor_document) OVER w AS old_document,
    lag(visit_date) OVER w AS old_date, lag(comment) OVER w AS old_comment
  FROM values_left WINDOW w AS (PARTITION BY request_id ORDER BY step, batch_seq)
),
edited AS (
  SELECT request_id, 'visitor_full_name' AS field, old_name AS old_value, visitor_full_name AS new_value, edited_at, batch_seq FROM chained WHERE step = 1
  UNION ALL SELECT request_id, 'visitor_document', old_document, visitor_document, edited_at, batch_seq FROM chained WHERE step = 1
  UNION ALL SELECT request_id, 'visit_date', strftime(old_date, '%Y-%m-%d'), strftime(visit_date, '%Y-%m-%d'), edited_at, batch_seq FROM chained WHERE step = 1
  UNION ALL SELECT request_id, 'comment', old_comment, comment, edited_at, batch_seq FROM chained WHERE step = 1
)
SELECT request_id, 'FIELD' AS entry_type, field, old_value, new_value, edited_at AS changed_at, NULL::bigint AS changed_by_user_id, batch_seq AS source_id
FROM edited WHERE old_value IS DISTINCT FROM new_value
UNION ALL
SELECT h.request_id, 'STATUS', 'status', coalesce(f.status_code, h.from_status_id::varchar), coalesce(g.status_code, h.to_status_id::varchar),
       h.changed_at, h.changed_by_user_id, h.history_id
FROM request_status_history h
LEFT JOIN status f ON f.status_id = h.from_status_id
LEFT JOIN status g ON g.status_id = h.to_status_id
