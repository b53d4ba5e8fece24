-- Null, zero and missing cells per measure column.
WITH cur AS (
  SELECT * FROM screenings
  QUALIFY row_number() OVER (PARTITION BY screening_id ORDER BY ingested_at DESC) = 1
), l AS (
  SELECT * FROM (
    SELECT 'pregnancies' AS column_name, 1 AS pos, pregnancies::DOUBLE AS v, false AS zm FROM cur
    UNION ALL SELECT 'glucose', 2, glucose::DOUBLE, true FROM cur
    UNION ALL SELECT 'blood_pressure', 3, blood_pressure::DOUBLE, true FROM cur
    UNION ALL SELECT 'skin_thickness', 4, skin_thickness::DOUBLE, true FROM cur
    UNION ALL SELECT 'insulin', 5, insulin::DOUBLE, true FROM cur
    UNION ALL SELECT 'bmi', 6, bmi, true FROM cur
    UNION ALL SELECT 'diabetes_pedigree', 7, diabetes_pedigree, true FROM cur
    UNION ALL SELECT 'age', 8, age::DOUBLE, true FROM cur
    UNION ALL SELECT 'outcome', 9, outcome::DOUBLE, false FROM cur)
)
SELECT column_name, count(*)::BIGINT AS n_rows,
       count(CASE WHEN v IS NULL OR isnan(v) THEN 1 END)::BIGINT AS n_null,
       count(CASE WHEN v = 0 THEN 1 END)::BIGINT AS n_zero,
       (count(CASE WHEN v IS NULL OR isnan(v) THEN 1 END)
        + CASE WHEN bool_or(zm) THEN count(CASE WHEN v = 0 THEN 1 END) ELSE 0 END)::BIGINT AS n_missing
FROM l GROUP BY column_name, pos ORDER BY pos
