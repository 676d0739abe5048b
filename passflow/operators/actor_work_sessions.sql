WITH o AS (
  SELECT changed_by_user_id, changed_at, request_id,
         lag(changed_at) OVER (PARTITION BY changed_by_user_id ORDER BY changed_at) AS prev_at
  FROM request_status_history
), s AS (
  SELECT *, sum(CASE WHEN prev_at IS NULL OR epoch_us(changed_at) - epoch_us(prev_at) >= 1800000000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY changed_by_user_id ORDER BY changed_at
                    RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
  FROM o
)
SELECT changed_by_user_id, min(changed_at) AS session_start, max(changed_at) AS session_end,
       count(*)::BIGINT AS transitions, count(DISTINCT request_id)::BIGINT AS requests
FROM s
GROUP BY changed_by_user_id, session_no
