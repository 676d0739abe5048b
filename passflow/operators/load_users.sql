WITH b AS (SELECT DISTINCT ON (batch_seq) * FROM user_intake ORDER BY batch_seq),
ok AS (
  SELECT b.batch_seq, b.full_name, b.email, r.role_id
  FROM b JOIN (SELECT role_name, min(role_id) AS role_id FROM user_role GROUP BY role_name) r ON r.role_name = b.role_name
  WHERE b.full_name IS NOT NULL AND b.email IS NOT NULL
    AND length(rtrim(b.full_name, ' ')) <= 150 AND length(rtrim(b.email, ' ')) <= 255
    AND b.email NOT IN (SELECT email FROM app_user WHERE email IS NOT NULL)
),
first AS (SELECT DISTINCT ON (email) * FROM ok ORDER BY email, batch_seq)
SELECT (SELECT coalesce(max(user_id), 0) FROM app_user) + batch_seq AS user_id,
       CASE WHEN length(full_name) > 150 THEN substr(full_name, 1, 150) ELSE full_name END AS full_name,
       email, role_id, true AS is_active, TIMESTAMPTZ '2026-07-01 00:00:00+00' AS created_at
FROM first
