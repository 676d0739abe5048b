WITH RECURSIVE
single AS (
  SELECT request_number, min(request_id) AS request_id FROM pass_request
  WHERE request_number IS NOT NULL GROUP BY request_number HAVING count(*) = 1
),
users AS (
  SELECT email, min(user_id) AS user_id, arg_min(role_id, user_id) AS role_id FROM app_user
  WHERE email IS NOT NULL GROUP BY email
),
codes AS (SELECT status_code, min(status_id) AS status_id FROM status GROUP BY status_code),
cmd AS (
  SELECT c.batch_seq, c.request_number, c.to_status_code, q.request_id, u.user_id AS actor_id, u.role_id AS actor_role_id,
         k.status_id AS to_status_id,
         (c.rejection_reason IS NULL OR trim(c.rejection_reason, ' ') = '') AS no_reason,
         row_number() OVER (PARTITION BY q.request_id ORDER BY c.batch_seq) AS step
  FROM status_command c
  LEFT JOIN single q ON q.request_number = c.request_number
  LEFT JOIN users u ON u.email = c.actor_email
  LEFT JOIN codes k ON k.status_code = c.to_status_code
),
walk(request_id, step, cur, batch_seq, outcome) AS (
  SELECT p.request_id, 0, min(p.current_status_id), NULL::BIGINT, NULL::VARCHAR
  FROM pass_request p WHERE p.request_id IN (SELECT request_id FROM cmd WHERE request_id IS NOT NULL)
  GROUP BY p.request_id
  UNION ALL
  SELECT w.request_id, w.step + 1,
         CASE WHEN d.outcome = 'ACCEPTED' THEN c.to_status_id ELSE w.cur END,
         c.batch_seq, d.outcome
  FROM walk w
  JOIN cmd c ON c.request_id = w.request_id AND c.step = w.step + 1,
  LATERAL (
    SELECT CASE
      WHEN c.actor_id IS NULL THEN 'UNKNOWN_ACTOR'
      WHEN c.to_status_id IS NULL THEN 'UNKNOWN_STATUS'
      WHEN w.cur IN (SELECT status_id FROM status WHERE status_code = 'COMPLETED') THEN 'COMPLETED'
      WHEN NOT EXISTS (SELECT 1 FROM transition_rule r
                       WHERE r.from_status_id IS NOT DISTINCT FROM w.cur AND r.to_status_id = c.to_status_id) THEN 'ILLEGAL'
      WHEN NOT EXISTS (SELECT 1 FROM transition_rule r
                       WHERE r.from_status_id IS NOT DISTINCT FROM w.cur AND r.to_status_id = c.to_status_id
                         AND r.role_id = c.actor_role_id) THEN 'WRONG_ROLE'
      WHEN c.to_status_id IN (SELECT status_id FROM status WHERE status_code = 'REJECTED') AND c.no_reason THEN 'NO_REASON'
      ELSE 'ACCEPTED' END AS outcome
  ) d
)
SELECT w.batch_seq, c.request_number, c.to_status_code, w.outcome, s.status_code AS status_after
FROM walk w
JOIN cmd c ON c.batch_seq = w.batch_seq
LEFT JOIN status s ON s.status_id = w.cur
WHERE w.step > 0
UNION ALL
SELECT batch_seq, request_number, to_status_code, 'UNKNOWN_REQUEST', NULL FROM cmd WHERE request_id IS NULL
