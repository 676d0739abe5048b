WITH c AS (
  SELECT r.visit_date, count(*)::BIGINT AS requests
  FROM pass_request r JOIN status s ON s.status_id = r.current_status_id
  WHERE s.status_code <> 'CANCELLED'
  GROUP BY r.visit_date
)
SELECT place::INTEGER AS place, visit_date, requests FROM (
  SELECT row_number() OVER (ORDER BY requests DESC, visit_date) AS place, visit_date, requests FROM c
) WHERE place <= 10
