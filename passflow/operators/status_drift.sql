WITH ranked AS (
  SELECT request_id, to_status_id,
         row_number() OVER (PARTITION BY request_id ORDER BY changed_at DESC, history_id DESC) AS rn
  FROM request_status_history
)
SELECT r.request_id, r.request_number,
       CASE WHEN h.request_id IS NULL THEN 'NO_HISTORY' ELSE 'MISMATCH' END AS drift,
       r.current_status_id, h.to_status_id AS latest_status_id
FROM pass_request r LEFT JOIN ranked h ON h.request_id = r.request_id AND h.rn = 1
WHERE h.request_id IS NULL OR r.current_status_id IS DISTINCT FROM h.to_status_id
