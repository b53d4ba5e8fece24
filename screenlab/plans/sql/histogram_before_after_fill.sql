-- Ten-bin histograms of complete rows and of median-filled rows.
WITH cur AS (
  SELECT * FROM screenings
  QUALIFY row_number() OVER (PARTITION BY screening_id ORDER BY ingested_at DESC) = 1
), z AS (
  SELECT screening_id, site_code, pregnancies,
         NULLIF(glucose, 0) AS glucose,
         NULLIF(blood_pressure, 0) AS blood_pressure,
         NULLIF(skin_thickness, 0) AS skin_thickness,
         NULLIF(insulin, 0) AS insulin,
         CASE WHEN bmi = 0 OR isnan(bmi) THEN NULL ELSE bmi END AS bmi,
         CASE WHEN diabetes_pedigree = 0 OR isnan(diabetes_pedigree) THEN NULL ELSE diabetes_pedigree END AS diabetes_pedigree,
         NULLIF(age, 0) AS age,
         outcome
  FROM cur
), n AS (
  SELECT * FROM z WHERE outcome IS NOT NULL
), m AS (
  SELECT median(glucose::DOUBLE) AS mg, median(insulin::DOUBLE) AS mi, median(bmi) AS mb,
         median(age::DOUBLE) AS ma FROM n
), f AS (
  SELECT screening_id, coalesce(glucose::DOUBLE, mg) AS glucose, coalesce(insulin::DOUBLE, mi) AS insulin,
         coalesce(bmi, mb) AS bmi, coalesce(age::DOUBLE, ma) AS age, outcome::DOUBLE AS outcome
  FROM n CROSS JOIN m
), d AS (
  SELECT screening_id, glucose::DOUBLE AS glucose, insulin::DOUBLE AS insulin, bmi, age::DOUBLE AS age,
         outcome::DOUBLE AS outcome
  FROM z WHERE glucose IS NOT NULL AND insulin IS NOT NULL AND bmi IS NOT NULL AND age IS NOT NULL
    AND outcome IS NOT NULL
), l AS (
  SELECT 'complete' AS stage, column_name, v FROM (UNPIVOT d ON glucose, insulin, bmi, age, outcome
    INTO NAME column_name VALUE v)
  UNION ALL
  SELECT 'filled', column_name, v FROM (UNPIVOT f ON glucose, insulin, bmi, age, outcome
    INTO NAME column_name VALUE v)
), r AS (
  SELECT stage, column_name, min(v) AS lo0, max(v) AS hi0 FROM l WHERE v IS NOT NULL GROUP BY ALL
), w AS (
  SELECT stage, column_name,
         CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
         (CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END - CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END) / 10.0 AS w
  FROM r
), c AS (
  SELECT l.stage, l.column_name, least(10, 1 + floor((l.v - w.lo) / w.w))::INT AS bin, count(*) AS n
  FROM l JOIN w ON l.stage = w.stage AND l.column_name = w.column_name
  WHERE l.v IS NOT NULL GROUP BY ALL
)
SELECT w.stage, w.column_name, b.bin::INT AS bin, w.lo + (b.bin - 1) * w.w AS lower, w.lo + b.bin * w.w AS upper,
       coalesce(c.n, 0)::BIGINT AS n
FROM w CROSS JOIN range(1, 11) b(bin)
LEFT JOIN c ON c.stage = w.stage AND c.column_name = w.column_name AND c.bin = b.bin
