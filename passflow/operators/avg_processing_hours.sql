WITH agg AS (
  SELECT sum((epoch_us(updated_at) - epoch_us(created_at))::HUGEINT) AS s, count(*)::HUGEINT AS n
  FROM pass_request WHERE created_at IS NOT NULL AND updated_at IS NOT NULL
)
SELECT CASE WHEN n > 0 THEN (sign(s) * ((abs(s) + n * 18000000) // (n * 36000000)))::DOUBLE / 100 END
       AS avg_processing_hours
FROM agg
