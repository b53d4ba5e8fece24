-- Feature summaries per clinic after zero replacement.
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
  SELECT site_code, column_name, v FROM ((SELECT site_code, screening_id, glucose::DOUBLE AS glucose,
      insulin::DOUBLE AS insulin, bmi, age::DOUBLE AS age FROM z) UNPIVOT INCLUDE NULLS (v FOR column_name IN (glucose, insulin, bmi, age)))
)
SELECT l.site_code, s.region, s.site_type, l.column_name, count(*)::BIGINT AS n_rows,
       (count(*) - count(v))::BIGINT AS n_missing, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.5) AS median, max(v) AS max
FROM l LEFT JOIN sites s ON s.site_code = l.site_code
GROUP BY l.site_code, s.region, s.site_type, l.column_name
