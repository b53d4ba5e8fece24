-- Complement naive Bayes on the non-negative feature rows; other rows get NULL.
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
), ok AS (
  SELECT * FROM fr WHERE glucose >= 0 AND insulin >= 0 AND bmi >= 0 AND age >= 0
), nk AS (
  SELECT k.k,
         sum(CASE WHEN ok.outcome <> k.k THEN glucose ELSE 0 END) + 1 AS n1,
         sum(CASE WHEN ok.outcome <> k.k THEN insulin ELSE 0 END) + 1 AS n2,
         sum(CASE WHEN ok.outcome <> k.k THEN bmi ELSE 0 END) + 1 AS n3,
         sum(CASE WHEN ok.outcome <> k.k THEN age ELSE 0 END) + 1 AS n4
  FROM (VALUES (0), (1)) k(k) CROSS JOIN ok GROUP BY k.k
), w AS (
  SELECT k, -ln(n1 / (n1 + n2 + n3 + n4)) AS w1, -ln(n2 / (n1 + n2 + n3 + n4)) AS w2,
         -ln(n3 / (n1 + n2 + n3 + n4)) AS w3, -ln(n4 / (n1 + n2 + n3 + n4)) AS w4
  FROM nk
), sc AS (
  SELECT ok.screening_id, any_value(ok.outcome) AS outcome,
         max(glucose * w1 + insulin * w2 + bmi * w3 + age * w4) FILTER (WHERE w.k = 0) AS s0,
         max(glucose * w1 + insulin * w2 + bmi * w3 + age * w4) FILTER (WHERE w.k = 1) AS s1
  FROM ok CROSS JOIN w GROUP BY ok.screening_id
)
SELECT screening_id, outcome, CASE WHEN s1 > s0 THEN 1 ELSE 0 END AS prediction FROM sc
UNION ALL
SELECT screening_id, outcome, NULL::INT FROM fr
WHERE NOT (glucose >= 0 AND insulin >= 0 AND bmi >= 0 AND age >= 0)
