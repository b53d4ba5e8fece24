-- Exact median fill of every column whose zeros mean missing.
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
), m AS (
  SELECT median(glucose::DOUBLE) AS glucose, median(blood_pressure::DOUBLE) AS blood_pressure,
         median(skin_thickness::DOUBLE) AS skin_thickness, median(insulin::DOUBLE) AS insulin,
         median(bmi) AS bmi, median(diabetes_pedigree) AS diabetes_pedigree, median(age::DOUBLE) AS age
  FROM z
)
SELECT z.screening_id, z.pregnancies,
       coalesce(z.glucose::DOUBLE, m.glucose) AS glucose,
       coalesce(z.blood_pressure::DOUBLE, m.blood_pressure) AS blood_pressure,
       coalesce(z.skin_thickness::DOUBLE, m.skin_thickness) AS skin_thickness,
       coalesce(z.insulin::DOUBLE, m.insulin) AS insulin,
       coalesce(z.bmi, m.bmi) AS bmi,
       coalesce(z.diabetes_pedigree, m.diabetes_pedigree) AS diabetes_pedigree,
       coalesce(z.age::DOUBLE, m.age) AS age,
       z.outcome
FROM z CROSS JOIN m
