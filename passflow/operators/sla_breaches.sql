WITH h AS (
  SELECT history_id, request_id, to_status_id, changed_at,
         lead(changed_at) OVER (PARTITION BY request_id ORDER BY changed_at, history_id) AS next_at
  FROM request_status_history WHERE changed_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00'
), s AS (
  SELECT h.*, st.status_code,
         CASE st.status_code WHEN 'CREATED' THEN 24 WHEN 'IN_REVIEW' THEN 48 WHEN 'APPROVED' THEN 168 END AS limit_h,
         coalesce(h.next_at, TIMESTAMPTZ '2026-07-01 00:00:00+00') AS stage_end
  FROM h JOIN status st ON st.status_id = h.to_status_id
)
SELECT history_id, request_id, status_code, changed_at AS stage_start, stage_end,
       (epoch_us(stage_end) - epoch_us(changed_at)) / 3600000000.0 AS duration_hours, next_at IS NULL AS is_open
FROM s
WHERE limit_h IS NOT NULL AND (epoch_us(stage_end) - epoch_us(changed_at)) / 3600000000.0 > limit_h
