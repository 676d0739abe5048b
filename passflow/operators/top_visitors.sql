WITH k AS (
  SELECT nullif(lower(trim(regexp_replace(visitor_full_name, '\s+', ' ', 'g'), ' ')), '') AS visitor_key
  FROM pass_request
), c AS (
  SELECT visitor_key, count(*)::BIGINT AS requests FROM k WHERE visitor_key IS NOT NULL GROUP BY visitor_key
)
SELECT place::INTEGER AS place, visitor_key, requests FROM (
  SELECT row_number() OVER (ORDER BY requests DESC, visitor_key) AS place, visitor_key, requests FROM c
) WHERE place <= 20
