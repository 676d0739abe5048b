WITH latest AS (
  SELECT request_id, changed_at,
         row_number() OVER (PARTITION BY request_id ORDER BY changed_at DESC, history_id DESC) AS rn
  FROM request_status_history WHERE changed_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00'
), a AS (
  SELECT r.request_id, r.request_number, s.status_code AS current_status,
         coalesce(l.changed_at, r.updated_at) AS entered_status_at,
         (epoch_us(TIMESTAMPTZ '2026-07-01 00:00:00+00') - epoch_us(coalesce(l.changed_at, r.updated_at))) / 3600000000.0 AS hours_in_status
  FROM pass_request r
  JOIN status s ON s.status_id = r.current_status_id
  LEFT JOIN latest l ON l.request_id = r.request_id AND l.rn = 1
  WHERE s.status_code IN ('CREATED', 'IN_REVIEW', 'APPROVED')
)
SELECT *, CASE WHEN hours_in_status < 24 THEN 'under 1 day' WHEN hours_in_status < 72 THEN '1-3 days'
               WHEN hours_in_status < 168 THEN '3-7 days' WHEN hours_in_status < 720 THEN '7-30 days'
               ELSE 'over 30 days' END AS age_bucket
FROM a
