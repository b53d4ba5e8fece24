-- Missing flags per measure after zero replacement.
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
)
SELECT screening_id,
       pregnancies IS NULL AS missing_pregnancies, glucose IS NULL AS missing_glucose,
       blood_pressure IS NULL AS missing_blood_pressure, skin_thickness IS NULL AS missing_skin_thickness,
       insulin IS NULL AS missing_insulin, bmi IS NULL AS missing_bmi,
       diabetes_pedigree IS NULL AS missing_diabetes_pedigree, age IS NULL AS missing_age,
       outcome IS NULL AS missing_outcome
FROM z
