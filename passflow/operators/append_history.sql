WITH b AS (SELECT DISTINCT ON (batch_seq) * FROM history_intake ORDER BY batch_seq),
single AS (
  SELECT request_number, min(request_id) AS request_id FROM pass_request
  WHERE request_number IS NOT NULL GROUP BY request_number HAVING count(*) = 1
),
codes AS (SELECT status_code, min(status_id) AS status_id FROM status GROUP BY status_code),
users AS (SELECT email, min(user_id) AS user_id FROM app_user WHERE email IS NOT NULL GROUP BY email),
resolved AS (
  SELECT b.batch_seq, q.request_id, f.status_id AS from_status_id, t.status_id AS to_status_id,
         u.user_id AS changed_by_user_id, b.comment, b.changed_at
  FROM b
  JOIN single q ON q.request_number = b.request_number
  JOIN codes t ON t.status_code = b.to_status_code
  JOIN users u ON u.email = b.actor_email
  LEFT JOIN codes f ON f.status_code = b.from_status_code
  WHERE b.from_status_code IS NULL OR f.status_id IS NOT NULL
),
fresh AS (
  SELECT * FROM resolved r
  WHERE NOT EXISTS (SELECT 1 FROM request_status_history h
                    WHERE h.request_id = r.request_id AND h.to_status_id = r.to_status_id AND h.changed_at = r.changed_at)
),
first AS (SELECT DISTINCT ON (request_id, to_status_id, changed_at) * FROM fresh ORDER BY request_id, to_status_id, changed_at, batch_seq)
SELECT (SELECT coalesce(max(history_id), 0) FROM request_status_history) + batch_seq AS history_id,
       request_id, from_status_id, to_status_id, changed_by_user_id, comment, changed_at
FROM first
