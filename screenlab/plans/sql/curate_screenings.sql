-- Latest version of each screening, as delivered.
WITH cur AS (
  SELECT * FROM screenings
  QUALIFY row_number() OVER (PARTITION BY screening_id ORDER BY ingested_at DESC) = 1
)
SELECT screening_id, patient_id, site_code, recorded_at, ingested_at, pregnancies, glucose,
       blood_pressure, skin_thickness, insulin, bmi, diabetes_pedigree, age, outcome
FROM cur
