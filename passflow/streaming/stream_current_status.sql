SELECT DISTINCT ON (request_number) request_number, to_status_code AS latest_status_code, changed_at AS latest_changed_at
FROM history_intake
ORDER BY request_number, changed_at DESC, batch_seq DESC
