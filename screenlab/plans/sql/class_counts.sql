-- Current screenings per outcome value.
WITH cur AS (
  SELECT * FROM screenings
  QUALIFY row_number() OVER (PARTITION BY screening_id ORDER BY ingested_at DESC) = 1
)
SELECT outcome, count(*)::BIGINT AS n, count(*) / sum(count(*)) OVER () AS share
FROM cur GROUP BY outcome
