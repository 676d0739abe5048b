SELECT strftime(r.created_at AT TIME ZONE 'UTC', '%Y-%m') AS created_month, t.pass_type_name, s.status_code,
       (3 - (GROUPING(strftime(r.created_at AT TIME ZONE 'UTC', '%Y-%m')) + GROUPING(t.pass_type_name) + GROUPING(s.status_code)))::INTEGER AS grouping_level,
       count(*)::BIGINT AS requests
FROM pass_request r
JOIN pass_type t ON t.pass_type_id = r.pass_type_id
JOIN status s ON s.status_id = r.current_status_id
GROUP BY ROLLUP (strftime(r.created_at AT TIME ZONE 'UTC', '%Y-%m'), t.pass_type_name, s.status_code)
