SELECT history_id, request_id, to_status_id,
       (epoch_us(lead(changed_at) OVER w) - epoch_us(changed_at)) / 1e6 AS seconds_in_status,
       (epoch_us(changed_at) - epoch_us(min(changed_at) OVER (PARTITION BY request_id))) / 1e6 AS seconds_since_first
FROM request_status_history
WINDOW w AS (PARTITION BY request_id ORDER BY changed_at, history_id)
