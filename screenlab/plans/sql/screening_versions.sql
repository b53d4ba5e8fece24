-- Screenings delivered more than once, with the measures that changed.
WITH v AS (
  SELECT screening_id, ingested_at, count(*) AS nr,
         any_value(pregnancies) AS pregnancies, any_value(glucose) AS glucose,
         any_value(blood_pressure) AS blood_pressure, any_value(skin_thickness) AS skin_thickness,
         any_value(insulin) AS insulin, any_value(bmi) AS bmi, any_value(diabetes_pedigree) AS diabetes_pedigree,
         any_value(age) AS age, any_value(outcome) AS outcome
  FROM screenings GROUP BY screening_id, ingested_at
), k AS (
  SELECT screening_id, sum(nr)::BIGINT AS n_rows, count(*)::BIGINT AS n_versions,
         min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
  FROM v GROUP BY screening_id HAVING sum(nr) > 1
), a AS (
  SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY screening_id ORDER BY ingested_at) = 1
), b AS (
  SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY screening_id ORDER BY ingested_at DESC) = 1
)
SELECT k.*, list_filter([
    CASE WHEN a.pregnancies IS DISTINCT FROM b.pregnancies THEN 'pregnancies' END,
    CASE WHEN a.glucose IS DISTINCT FROM b.glucose THEN 'glucose' END,
    CASE WHEN a.blood_pressure IS DISTINCT FROM b.blood_pressure THEN 'blood_pressure' END,
    CASE WHEN a.skin_thickness IS DISTINCT FROM b.skin_thickness THEN 'skin_thickness' END,
    CASE WHEN a.insulin IS DISTINCT FROM b.insulin THEN 'insulin' END,
    CASE WHEN a.bmi IS DISTINCT FROM b.bmi THEN 'bmi' END,
    CASE WHEN a.diabetes_pedigree IS DISTINCT FROM b.diabetes_pedigree THEN 'diabetes_pedigree' END,
    CASE WHEN a.age IS DISTINCT FROM b.age THEN 'age' END,
    CASE WHEN a.outcome IS DISTINCT FROM b.outcome THEN 'outcome' END], lambda x: x IS NOT NULL) AS changed_columns
FROM k JOIN a USING (screening_id) JOIN b USING (screening_id)
