SELECT s.status_code, s.status_name, count(*)::BIGINT AS request_count
FROM pass_request r JOIN status s ON s.status_id = r.current_status_id
GROUP BY s.status_id, s.status_code, s.status_name
ORDER BY request_count DESC, s.status_code
