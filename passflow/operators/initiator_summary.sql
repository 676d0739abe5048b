SELECT u.user_id, u.email, u.full_name, count(*)::BIGINT AS requests,
       count(*) FILTER (WHERE s.status_code IN ('CREATED', 'IN_REVIEW', 'APPROVED'))::BIGINT AS open_requests,
       count(*) FILTER (WHERE s.status_code = 'REJECTED')::BIGINT AS rejected,
       max(r.created_at) AS last_created_at
FROM pass_request r
JOIN app_user u ON u.user_id = r.initiator_id
LEFT JOIN status s ON s.status_id = r.current_status_id
GROUP BY u.user_id, u.email, u.full_name
