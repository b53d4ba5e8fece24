-- Keyed CSV round trip returns the feature rows unchanged.
WITH cur AS (
  SELECT * FROM screenings
  QUALIFY row_number() OVER (PARTITION BY screening_id ORDER BY ingested_at DESC) = 1
), n AS (
  SELECT screening_id,
         NULLIF(glucose, 0)::DOUBLE AS g, NULLIF(insulin, 0)::DOUBLE AS i,
         CASE WHEN bmi = 0 OR isnan(bmi) THEN NULL ELSE bmi END AS b,
         NULLIF(age, 0)::DOUBLE AS a, outcome
  FROM cur WHERE outcome IS NOT NULL
), m AS (
  SELECT avg(g) AS mg, median(i) AS mi, median(b) AS mb, median(a) AS ma FROM n
), fr AS (
  SELECT screening_id, coalesce(g, mg) AS glucose, coalesce(i, mi) AS insulin, coalesce(b, mb) AS bmi,
         coalesce(a, ma) AS age, outcome
  FROM n CROSS JOIN m
)
SELECT * FROM fr
