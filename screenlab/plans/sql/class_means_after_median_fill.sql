-- Class means of glucose, insulin and bmi after median filling.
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
  SELECT median(glucose::DOUBLE) AS mg, median(insulin::DOUBLE) AS mi, median(bmi) AS mb FROM n
)
SELECT outcome,
       count(*)::BIGINT AS n_rows,
       count(CASE WHEN glucose IS NULL OR insulin IS NULL OR bmi IS NULL THEN 1 END)::BIGINT AS n_imputed,
       avg(coalesce(glucose::DOUBLE, mg)) AS avg_glucose,
       avg(coalesce(insulin::DOUBLE, mi)) AS avg_insulin,
       avg(coalesce(bmi, mb)) AS avg_bmi
FROM n CROSS JOIN m
GROUP BY outcome
ORDER BY outcome
