WITH newest AS (SELECT request_id, arg_max(visit_date, batch_seq) AS new_date FROM request_edit GROUP BY request_id),
moved AS (
  SELECT strftime(r.visit_date, '%Y-%m') AS old_month, e.request_id IS NOT NULL AS edited,
    strftime(CASE WHEN e.request_id IS NULL THEN r.visit_date ELSE e.new_date END, '%Y-%m') AS new_month
  FROM pass_request r
  LEFT JOIN newest e ON e.request_id = r.request_id
    AND coalesce(r.current_status_id NOT IN (SELECT status_id FROM status WHERE status_code = 'COMPLETED'), true)
),
sides AS (
  SELECT old_month AS layout_month, 1 AS before, 0 AS after, 0 AS edited_after, edited FROM moved
  UNION ALL SELECT new_month, 0, 1, edited::int, edited FROM moved
)
SELECT layout_month, sum(before)::bigint AS rows_before, sum(after)::bigint AS rows_after, sum(edited_after)::bigint AS rows_edited,
  bool_or(edited) AS rewritten
FROM sides GROUP BY layout_month
