SELECT t.pass_type_name, strftime(r.created_at AT TIME ZONE 'UTC', '%Y-%m') AS created_month,
       count(*) FILTER (WHERE s.status_code IN ('APPROVED', 'COMPLETED'))::BIGINT AS approved,
       count(*) FILTER (WHERE s.status_code = 'REJECTED')::BIGINT AS rejected,
       count(*) FILTER (WHERE s.status_code IN ('APPROVED', 'COMPLETED'))::DOUBLE / count(*) AS approval_rate
FROM pass_request r
JOIN pass_type t ON t.pass_type_id = r.pass_type_id
JOIN status s ON s.status_id = r.current_status_id
WHERE s.status_code IN ('APPROVED', 'COMPLETED', 'REJECTED')
GROUP BY 1, 2
