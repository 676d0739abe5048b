SELECT * FROM pass_request ORDER BY request_id LIMIT 10
