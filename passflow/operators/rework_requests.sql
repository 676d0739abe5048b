WITH e AS (SELECT DISTINCT request_id, to_status_id, changed_at FROM request_status_history)
SELECT e.request_id, coalesce(s.status_code, CAST(e.to_status_id AS VARCHAR)) AS status_code, count(*)::BIGINT AS times
FROM e LEFT JOIN status s ON s.status_id = e.to_status_id
GROUP BY e.request_id, e.to_status_id, s.status_code
HAVING count(*) > 1
