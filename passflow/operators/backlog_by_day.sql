WITH days AS (
  SELECT CAST(d AS DATE) AS calendar_day
  FROM generate_series(DATE '2024-01-01', DATE '2026-07-31', INTERVAL 1 DAY) g(d)
), ranked AS (
  SELECT d.calendar_day, h.request_id, h.to_status_id,
         row_number() OVER (PARTITION BY d.calendar_day, h.request_id ORDER BY h.changed_at DESC, h.history_id DESC) AS rn
  FROM days d JOIN request_status_history h
    ON h.changed_at < (d.calendar_day + INTERVAL 1 DAY)::TIMESTAMP AT TIME ZONE 'UTC'
)
SELECT d.calendar_day,
       (SELECT count(DISTINCT r.request_id) FROM ranked r JOIN status s ON s.status_id = r.to_status_id
        WHERE r.calendar_day = d.calendar_day AND r.rn = 1
          AND s.status_code IN ('CREATED', 'IN_REVIEW', 'APPROVED'))::BIGINT AS open_requests
FROM days d
