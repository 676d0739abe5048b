WITH b AS (SELECT DISTINCT ON (batch_seq) * FROM history_intake ORDER BY batch_seq)
SELECT time_bucket(INTERVAL 1 HOUR, changed_at) AS window_start, to_status_code, count(*)::BIGINT AS transitions
FROM b GROUP BY 1, 2
