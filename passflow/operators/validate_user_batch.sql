WITH b AS (SELECT DISTINCT ON (batch_seq) * FROM user_intake ORDER BY batch_seq),
v AS (
  SELECT batch_seq, 'NOT_NULL' AS rule, 'full_name' AS column_name FROM b WHERE full_name IS NULL
  UNION ALL SELECT batch_seq, 'NOT_NULL', 'email' FROM b WHERE email IS NULL
  UNION ALL SELECT batch_seq, 'NOT_NULL', 'role_name' FROM b WHERE role_name IS NULL
  UNION ALL SELECT batch_seq, 'LENGTH', 'full_name' FROM b WHERE length(rtrim(full_name, ' ')) > 150
  UNION ALL SELECT batch_seq, 'LENGTH', 'email' FROM b WHERE length(rtrim(email, ' ')) > 255
  UNION ALL SELECT batch_seq, 'UNRESOLVED', 'role_name' FROM b
  WHERE role_name IS NOT NULL AND role_name NOT IN (SELECT role_name FROM user_role WHERE role_name IS NOT NULL)
)
SELECT * FROM v
