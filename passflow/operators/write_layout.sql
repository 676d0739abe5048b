SELECT 'pass_request' AS table_name, strftime(visit_date, '%Y-%m') AS layout_month, count(*)::BIGINT AS row_count
FROM pass_request GROUP BY 2
UNION ALL
SELECT 'request_status_history', strftime(changed_at AT TIME ZONE 'UTC', '%Y-%m'), count(*)::BIGINT
FROM request_status_history GROUP BY 2
