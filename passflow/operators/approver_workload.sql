SELECT h.changed_by_user_id, strftime(h.changed_at AT TIME ZONE 'UTC', '%Y-%m') AS change_month,
       count(*) FILTER (WHERE s.status_code = 'IN_REVIEW')::BIGINT AS reviews,
       count(*) FILTER (WHERE s.status_code = 'APPROVED')::BIGINT AS approvals,
       count(*) FILTER (WHERE s.status_code = 'REJECTED')::BIGINT AS rejections,
       count(DISTINCT h.request_id)::BIGINT AS requests
FROM request_status_history h JOIN status s ON s.status_id = h.to_status_id
WHERE s.status_code IN ('IN_REVIEW', 'APPROVED', 'REJECTED')
GROUP BY 1, 2
