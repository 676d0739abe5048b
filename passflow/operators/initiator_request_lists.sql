WITH users AS (SELECT DISTINCT ON (user_id) * FROM app_user ORDER BY user_id, email NULLS FIRST, full_name NULLS FIRST)
SELECT r.initiator_id, u.email AS initiator_email, u.full_name AS initiator_name,
       row_number() OVER (PARTITION BY r.initiator_id ORDER BY r.created_at DESC NULLS LAST, r.request_id NULLS FIRST) AS list_position,
       r.request_id, r.request_number, r.visitor_full_name, r.visit_date, s.status_code AS current_status, r.created_at
FROM pass_request r JOIN users u ON u.user_id = r.initiator_id JOIN status s ON s.status_id = r.current_status_id
