-- Each clinic's feature distributions against those of all clinics, month by month:
-- the share of values up to x is compared at every value x of the month.
WITH cur AS (
  SELECT * FROM screenings
  QUALIFY row_number() OVER (PARTITION BY screening_id ORDER BY ingested_at DESC) = 1
), z AS (
  SELECT site_code, date_trunc('month', recorded_at)::DATE AS month_start,
         NULLIF(glucose, 0)::DOUBLE AS glucose, NULLIF(insulin, 0)::DOUBLE AS insulin,
         CASE WHEN bmi = 0 OR isnan(bmi) THEN NULL ELSE bmi END AS bmi, NULLIF(age, 0)::DOUBLE AS age
  FROM cur
), l AS (
  SELECT site_code, month_start, column_name, v FROM (z UNPIVOT (v FOR column_name IN (glucose, insulin, bmi, age)))
), x AS (
  SELECT month_start, column_name, v AS x, sum(count(*)) OVER (PARTITION BY month_start, column_name ORDER BY v) AS pooled_until
  FROM l GROUP BY month_start, column_name, v
), p AS (
  SELECT month_start, column_name, count(*) AS n_pooled, avg(v) AS pooled_mean FROM l GROUP BY month_start, column_name
), s AS (
  SELECT site_code, month_start, column_name, count(*) AS n_values, avg(v) AS mean, list(v) AS vs
  FROM l GROUP BY site_code, month_start, column_name
), d AS (
  SELECT s.site_code, month_start, column_name,
         max(abs(len(list_filter(s.vs, lambda v: v <= x.x)) / s.n_values - x.pooled_until / p.n_pooled)) AS ks_distance
  FROM s JOIN x USING (month_start, column_name) JOIN p USING (month_start, column_name)
  GROUP BY s.site_code, month_start, column_name
)
SELECT s.site_code, month_start, column_name, s.n_values::BIGINT AS n_values, p.n_pooled::BIGINT AS n_pooled,
       s.mean, p.pooled_mean, d.ks_distance, d.ks_distance * sqrt(s.n_values) > 1.63 AS shifted
FROM s JOIN p USING (month_start, column_name) JOIN d USING (site_code, month_start, column_name)
