WITH h AS (
  SELECT history_id, request_id, to_status_id, changed_at,
         lead(changed_at) OVER (PARTITION BY request_id ORDER BY changed_at, history_id) AS next_at
  FROM request_status_history WHERE changed_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00'
),
s AS (
  SELECT h.*, st.status_code,
         3600000000 * CASE st.status_code WHEN 'CREATED' THEN 24 WHEN 'IN_REVIEW' THEN 48 WHEN 'APPROVED' THEN 168 END AS limit_us,
         epoch_us(coalesce(next_at, TIMESTAMPTZ '2026-07-01 00:00:00+00')) - epoch_us(changed_at) AS lasted
  FROM h JOIN status st ON st.status_id = h.to_status_id
),
running AS (SELECT * FROM s WHERE next_at IS NULL AND lasted <= limit_us),
counted AS (
  SELECT o.history_id, count(e.history_id) AS longer, count(e.history_id) FILTER (e.lasted > o.limit_us) AS missed
  FROM running o LEFT JOIN s e ON e.status_code = o.status_code AND e.next_at IS NOT NULL AND e.lasted > o.lasted
  GROUP BY o.history_id
)
SELECT o.history_id, request_id, status_code, changed_at AS stage_start, (limit_us - lasted) / 3600000000.0 AS hours_left,
       longer AS comparable_stages, CASE WHEN longer > 0 THEN missed / longer END AS breach_share
FROM running o JOIN counted c ON c.history_id = o.history_id
