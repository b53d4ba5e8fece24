-- Ten equal-width bins per measure column after zero replacement, empty bins included.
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
), l AS (
  SELECT column_name, v FROM ((SELECT pregnancies::DOUBLE AS pregnancies, glucose::DOUBLE AS glucose,
      blood_pressure::DOUBLE AS blood_pressure, skin_thickness::DOUBLE AS skin_thickness,
      insulin::DOUBLE AS insulin, bmi::DOUBLE AS bmi, diabetes_pedigree::DOUBLE AS diabetes_pedigree,
      age::DOUBLE AS age, outcome::DOUBLE AS outcome, rid FROM (SELECT *, screening_id AS rid FROM z)) UNPIVOT INCLUDE NULLS (v FOR column_name IN (pregnancies, glucose, blood_pressure, skin_thickness, insulin, bmi, diabetes_pedigree, age, outcome)))
), r AS (
  SELECT column_name, min(v) AS lo0, max(v) AS hi0 FROM l WHERE v IS NOT NULL GROUP BY ALL
), w AS (
  SELECT column_name,
         CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
         (CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END - CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END) / 10.0 AS w
  FROM r
), c AS (
  SELECT l.column_name, least(10, 1 + floor((l.v - w.lo) / w.w))::INT AS bin, count(*) AS n
  FROM l JOIN w ON l.column_name = w.column_name
  WHERE l.v IS NOT NULL GROUP BY ALL
)
SELECT w.column_name, b.bin::INT AS bin, w.lo + (b.bin - 1) * w.w AS lower, w.lo + b.bin * w.w AS upper,
       coalesce(c.n, 0)::BIGINT AS n
FROM w CROSS JOIN range(1, 11) b(bin)
LEFT JOIN c ON c.column_name = w.column_name AND c.bin = b.bin
