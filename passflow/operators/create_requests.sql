WITH f AS (
  SELECT DISTINCT ON (batch_seq) *,
    CASE WHEN length(rtrim(request_number, ' ')) <= 30 THEN substring(request_number, 1, 30) END AS number
  FROM request_intake ORDER BY batch_seq
),
checked AS (
  SELECT *,
    number IS NULL OR number IN (SELECT request_number FROM pass_request WHERE request_number IS NOT NULL) AS no_number,
    CASE
      WHEN pass_type_name IS NULL OR pass_type_name NOT IN (SELECT pass_type_name FROM pass_type) THEN 'pass_type_name'
      WHEN initiator_email IS NULL OR initiator_email NOT IN (SELECT email FROM app_user WHERE email IS NOT NULL) THEN 'initiator_email'
      WHEN visitor_full_name IS NULL OR length(rtrim(visitor_full_name, ' ')) > 150 THEN 'visitor_full_name'
      WHEN visit_date IS NULL THEN 'visit_date'
    END AS other_field
  FROM f
),
takers AS (SELECT number, min(batch_seq) AS taken_by FROM checked WHERE NOT no_number AND other_field IS NULL GROUP BY number),
judged AS (
  SELECT c.batch_seq, c.request_number, CASE WHEN no_number OR c.batch_seq > t.taken_by THEN 'request_number' ELSE other_field END AS field
  FROM checked c LEFT JOIN takers t ON t.number = c.number
)
SELECT batch_seq, request_number, CASE WHEN field IS NULL THEN 'CREATED' ELSE 'REFUSED' END AS outcome, field
FROM judged
