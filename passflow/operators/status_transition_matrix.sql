WITH m AS (
  SELECT from_status_id, to_status_id, count(*)::BIGINT AS moves
  FROM request_status_history WHERE from_status_id IS NOT NULL
  GROUP BY from_status_id, to_status_id
)
SELECT coalesce(fs.status_code, CAST(m.from_status_id AS VARCHAR)) AS from_status_code,
       coalesce(ts.status_code, CAST(m.to_status_id AS VARCHAR)) AS to_status_code,
       m.moves, m.moves / sum(m.moves) OVER (PARTITION BY m.from_status_id) AS share
FROM m
LEFT JOIN status fs ON fs.status_id = m.from_status_id
LEFT JOIN status ts ON ts.status_id = m.to_status_id
