-- Labelled rows by combination of missing features.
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
), p AS (
  SELECT coalesce(nullif(concat_ws('+',
           CASE WHEN glucose IS NULL THEN 'glucose' END,
           CASE WHEN insulin IS NULL THEN 'insulin' END,
           CASE WHEN bmi IS NULL THEN 'bmi' END,
           CASE WHEN age IS NULL THEN 'age' END), ''), 'none') AS pattern
  FROM z WHERE outcome IS NOT NULL
)
SELECT pattern, count(*)::BIGINT AS n_rows, count(*) / sum(count(*)) OVER () AS share
FROM p GROUP BY pattern
