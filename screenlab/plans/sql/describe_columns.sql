-- Per measure column of current screenings: count, mean, std, min, exact quartiles, max.
WITH cur AS (
  SELECT * FROM screenings
  QUALIFY row_number() OVER (PARTITION BY screening_id ORDER BY ingested_at DESC) = 1
), pos AS (
  SELECT * FROM (VALUES ('pregnancies', 1), ('glucose', 2), ('blood_pressure', 3), ('skin_thickness', 4),
    ('insulin', 5), ('bmi', 6), ('diabetes_pedigree', 7), ('age', 8), ('outcome', 9)) t(column_name, pos)
), l AS (
  SELECT column_name, CASE WHEN isnan(v) THEN NULL ELSE v END AS v
  FROM ((SELECT pregnancies::DOUBLE AS pregnancies, glucose::DOUBLE AS glucose,
      blood_pressure::DOUBLE AS blood_pressure, skin_thickness::DOUBLE AS skin_thickness,
      insulin::DOUBLE AS insulin, bmi::DOUBLE AS bmi, diabetes_pedigree::DOUBLE AS diabetes_pedigree,
      age::DOUBLE AS age, outcome::DOUBLE AS outcome, rid FROM (SELECT *, screening_id AS rid FROM cur)) UNPIVOT INCLUDE NULLS (v FOR column_name IN (pregnancies, glucose, blood_pressure, skin_thickness, insulin, bmi, diabetes_pedigree, age, outcome)))
)
SELECT l.column_name, count(v)::BIGINT AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75,
       max(v) AS max
FROM l JOIN pos USING (column_name)
GROUP BY l.column_name, pos.pos ORDER BY pos.pos
