-- Column profiles: raw, zeros as missing, and after median filling.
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
), pos AS (
  SELECT * FROM (VALUES ('pregnancies', 1), ('glucose', 2), ('blood_pressure', 3), ('skin_thickness', 4),
    ('insulin', 5), ('bmi', 6), ('diabetes_pedigree', 7), ('age', 8), ('outcome', 9)) t(column_name, pos)
), n AS (
  SELECT * FROM z WHERE outcome IS NOT NULL
), m AS (
  SELECT median(glucose::DOUBLE) AS mg, median(insulin::DOUBLE) AS mi, median(bmi) AS mb,
         median(age::DOUBLE) AS ma FROM n
), f AS (
  SELECT screening_id, coalesce(glucose::DOUBLE, mg) AS glucose, coalesce(insulin::DOUBLE, mi) AS insulin,
         coalesce(bmi, mb) AS bmi, coalesce(age::DOUBLE, ma) AS age, outcome::DOUBLE AS outcome
  FROM n CROSS JOIN m
), l AS (
  SELECT 'raw' AS stage, column_name, v FROM ((SELECT pregnancies::DOUBLE AS pregnancies, glucose::DOUBLE AS glucose,
      blood_pressure::DOUBLE AS blood_pressure, skin_thickness::DOUBLE AS skin_thickness,
      insulin::DOUBLE AS insulin, bmi::DOUBLE AS bmi, diabetes_pedigree::DOUBLE AS diabetes_pedigree,
      age::DOUBLE AS age, outcome::DOUBLE AS outcome, screening_id FROM cur)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (pregnancies, glucose, blood_pressure, skin_thickness, insulin, bmi, diabetes_pedigree, age, outcome)))
  UNION ALL
  SELECT 'zero_as_missing', column_name, v FROM ((SELECT pregnancies::DOUBLE AS pregnancies, glucose::DOUBLE AS glucose,
      blood_pressure::DOUBLE AS blood_pressure, skin_thickness::DOUBLE AS skin_thickness,
      insulin::DOUBLE AS insulin, bmi::DOUBLE AS bmi, diabetes_pedigree::DOUBLE AS diabetes_pedigree,
      age::DOUBLE AS age, outcome::DOUBLE AS outcome, screening_id FROM z)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (pregnancies, glucose, blood_pressure, skin_thickness, insulin, bmi, diabetes_pedigree, age, outcome)))
  UNION ALL
  SELECT 'filled', column_name, v FROM ((SELECT glucose, insulin, bmi, age, outcome, screening_id FROM f)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (glucose, insulin, bmi, age, outcome)))
), c AS (
  SELECT stage, column_name, CASE WHEN isnan(v) THEN NULL ELSE v END AS v FROM l
)
SELECT stage, c.column_name, count(*)::BIGINT AS n_rows, (count(*) - count(v))::BIGINT AS n_missing,
       avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q75,
       max(v) AS max
FROM c JOIN pos USING (column_name)
GROUP BY stage, c.column_name, pos.pos
