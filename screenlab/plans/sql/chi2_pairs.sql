-- Binned contingency statistics of every pair of measure columns after zero replacement.
WITH cur AS (
  SELECT * FROM screenings
  QUALIFY row_number() OVER (PARTITION BY screening_id ORDER BY ingested_at DESC) = 1
), z AS (
  SELECT screening_id, pregnancies::DOUBLE AS pregnancies,
         NULLIF(glucose, 0)::DOUBLE AS glucose, NULLIF(blood_pressure, 0)::DOUBLE AS blood_pressure,
         NULLIF(skin_thickness, 0)::DOUBLE AS skin_thickness, NULLIF(insulin, 0)::DOUBLE AS insulin,
         CASE WHEN bmi = 0 OR isnan(bmi) THEN NULL ELSE bmi END AS bmi,
         CASE WHEN diabetes_pedigree = 0 OR isnan(diabetes_pedigree) THEN NULL ELSE diabetes_pedigree END AS diabetes_pedigree,
         NULLIF(age, 0)::DOUBLE AS age, outcome::DOUBLE AS outcome
  FROM cur
), l AS (
  SELECT screening_id, column_name, v FROM (UNPIVOT z ON pregnancies, glucose, blood_pressure, skin_thickness,
    insulin, bmi, diabetes_pedigree, age, outcome INTO NAME column_name VALUE v)
), pos AS (
  SELECT * FROM (VALUES ('pregnancies', 1), ('glucose', 2), ('blood_pressure', 3), ('skin_thickness', 4),
    ('insulin', 5), ('bmi', 6), ('diabetes_pedigree', 7), ('age', 8), ('outcome', 9)) t(column_name, pos)
), rg AS (
  SELECT column_name, min(v) AS lo, max(v) AS hi FROM l GROUP BY column_name
), b AS (
  SELECT l.screening_id, l.column_name,
         CASE WHEN rg.lo = rg.hi THEN 1 ELSE greatest(1, ceil(10 * (l.v - rg.lo) / (rg.hi - rg.lo)))::INT END AS bin
  FROM l JOIN rg USING (column_name)
), prs AS (
  SELECT a.column_name AS col_x, b2.column_name AS col_y, pa.pos AS px, pb.pos AS py
  FROM pos pa JOIN pos pb ON pa.pos < pb.pos
  JOIN (SELECT DISTINCT column_name FROM pos) a ON a.column_name = pa.column_name
  JOIN (SELECT DISTINCT column_name FROM pos) b2 ON b2.column_name = pb.column_name
), cells AS (
  SELECT prs.col_x, prs.col_y, x.bin AS b_x, y.bin AS b_y, count(*)::DOUBLE AS o
  FROM prs JOIN b x ON x.column_name = prs.col_x JOIN b y ON y.column_name = prs.col_y
   AND y.screening_id = x.screening_id
  GROUP BY ALL
), t AS (
  SELECT *, sum(o) OVER (PARTITION BY col_x, col_y, b_x) AS rt, sum(o) OVER (PARTITION BY col_x, col_y, b_y) AS ct
  FROM cells
), s AS (
  SELECT col_x, col_y, sum(o) AS n, sum(o * o / (rt * ct)) AS q, count(DISTINCT b_x) AS r, count(DISTINCT b_y) AS c
  FROM t GROUP BY col_x, col_y
)
SELECT prs.col_x, prs.col_y, coalesce(s.n, 0)::BIGINT AS n, coalesce(s.r, 0)::INT AS r, coalesce(s.c, 0)::INT AS c,
       s.n * (s.q - 1) AS chi2, ((s.r - 1) * (s.c - 1))::BIGINT AS pedestal,
       (s.n * (least(s.r, s.c) - 1))::DOUBLE AS chi2_max
FROM prs LEFT JOIN s ON s.col_x = prs.col_x AND s.col_y = prs.col_y
ORDER BY prs.px, prs.py
