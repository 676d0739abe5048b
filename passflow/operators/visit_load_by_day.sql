SELECT r.visit_date, t.pass_type_name, count(*)::BIGINT AS expected_visits,
       count(*) FILTER (WHERE s.status_code = 'APPROVED')::BIGINT AS approved
FROM pass_request r
JOIN status s ON s.status_id = r.current_status_id
JOIN pass_type t ON t.pass_type_id = r.pass_type_id
WHERE r.visit_date >= DATE '2026-07-01' AND s.status_code IN ('CREATED', 'IN_REVIEW', 'APPROVED')
GROUP BY r.visit_date, t.pass_type_name
