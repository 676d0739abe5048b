SELECT u.full_name AS initiator_name, count(*)::BIGINT AS requests_created
FROM pass_request r JOIN app_user u ON u.user_id = r.initiator_id
GROUP BY u.full_name
ORDER BY requests_created DESC, u.full_name
