WITH k AS (
  SELECT request_id, visit_date,
         nullif(lower(trim(regexp_replace(visitor_full_name, '\s+', ' ', 'g'), ' ')), '') AS visitor_key
  FROM pass_request
)
SELECT visit_date, visitor_key, count(*)::BIGINT AS requests, list_sort(list(request_id)) AS request_ids
FROM k WHERE visitor_key IS NOT NULL
GROUP BY visit_date, visitor_key
HAVING count(*) >= 2
