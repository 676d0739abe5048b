SELECT DISTINCT ON (request_id, to_status_id, changed_at)
       history_id, request_id, from_status_id, to_status_id, changed_by_user_id, comment, changed_at
FROM request_status_history
ORDER BY request_id, to_status_id, changed_at, history_id
