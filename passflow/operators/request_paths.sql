WITH o AS (
  SELECT h.request_id, h.changed_at, h.history_id, h.from_status_id,
         coalesce(s.status_code, CAST(h.to_status_id AS VARCHAR)) AS label,
         lag(h.to_status_id) OVER (PARTITION BY h.request_id ORDER BY h.changed_at, h.history_id) AS prev_to,
         row_number() OVER (PARTITION BY h.request_id ORDER BY h.changed_at, h.history_id) AS rn
  FROM request_status_history h LEFT JOIN status s ON s.status_id = h.to_status_id
)
SELECT request_id, string_agg(label, '>' ORDER BY changed_at, history_id) AS path, count(*)::BIGINT AS steps,
       count(*) FILTER (WHERE rn > 1 AND from_status_id IS DISTINCT FROM prev_to)::BIGINT AS breaks
FROM o GROUP BY request_id
