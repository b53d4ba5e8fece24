-- Classification report of the Gaussian naive Bayes predictions.
WITH cur AS (
  SELECT * FROM screenings
  QUALIFY row_number() OVER (PARTITION BY screening_id ORDER BY ingested_at DESC) = 1
), n AS (
  SELECT screening_id,
         NULLIF(glucose, 0)::DOUBLE AS g, NULLIF(insulin, 0)::DOUBLE AS i,
         CASE WHEN bmi = 0 OR isnan(bmi) THEN NULL ELSE bmi END AS b,
         NULLIF(age, 0)::DOUBLE AS a, outcome
  FROM cur WHERE outcome IS NOT NULL
), m AS (
  SELECT avg(g) AS mg, median(i) AS mi, median(b) AS mb, median(a) AS ma FROM n
), fr AS (
  SELECT screening_id, coalesce(g, mg) AS glucose, coalesce(i, mi) AS insulin, coalesce(b, mb) AS bmi,
         coalesce(a, ma) AS age, outcome
  FROM n CROSS JOIN m
), st AS (
  SELECT outcome AS k, count(*) AS nk, avg(glucose) AS m1, var_pop(glucose) AS v1, avg(insulin) AS m2,
         var_pop(insulin) AS v2, avg(bmi) AS m3, var_pop(bmi) AS v3, avg(age) AS m4, var_pop(age) AS v4
  FROM fr GROUP BY outcome
), eps AS (
  SELECT 1e-9 * greatest(var_pop(glucose), var_pop(insulin), var_pop(bmi), var_pop(age)) AS e,
         count(*) AS nt FROM fr
), sc AS (
  SELECT fr.screening_id, fr.outcome, st.k,
         ln(st.nk / eps.nt)
         - 0.5 * (ln(2 * pi() * (v1 + e)) + (glucose - m1) ^ 2 / (v1 + e))
         - 0.5 * (ln(2 * pi() * (v2 + e)) + (insulin - m2) ^ 2 / (v2 + e))
         - 0.5 * (ln(2 * pi() * (v3 + e)) + (bmi - m3) ^ 2 / (v3 + e))
         - 0.5 * (ln(2 * pi() * (v4 + e)) + (age - m4) ^ 2 / (v4 + e)) AS s
  FROM fr CROSS JOIN st CROSS JOIN eps
), pred AS (
  SELECT screening_id, any_value(outcome) AS outcome,
         CASE WHEN max(s) FILTER (WHERE k = 1) > max(s) FILTER (WHERE k = 0) THEN 1 ELSE 0 END AS prediction
  FROM sc GROUP BY screening_id
), cls AS (
  SELECT DISTINCT c FROM (SELECT outcome AS c FROM pred UNION ALL SELECT prediction FROM pred) WHERE c IS NOT NULL
), cc AS (
  SELECT c,
         count(CASE WHEN outcome = c AND prediction = c THEN 1 END) AS tp,
         count(CASE WHEN outcome <> c AND prediction = c THEN 1 END) AS fp,
         count(CASE WHEN outcome = c AND prediction <> c THEN 1 END) AS fn,
         count(CASE WHEN outcome = c THEN 1 END) AS support
  FROM cls CROSS JOIN pred GROUP BY c
), pr AS (
  SELECT c, support,
         coalesce(CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END, 0) AS precision,
         coalesce(CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END, 0) AS recall
  FROM cc
), per AS (
  SELECT c::VARCHAR AS class, precision, recall,
         coalesce(CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) END, 0) AS f1,
         support::BIGINT AS support
  FROM pr
), tot AS (
  SELECT count(*) AS n, count(CASE WHEN outcome = prediction THEN 1 END) AS ok FROM pred
)
SELECT * FROM per
UNION ALL SELECT 'accuracy', NULL, NULL, ok / n, n::BIGINT FROM tot
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), any_value(tot.n)::BIGINT FROM per CROSS JOIN tot
UNION ALL SELECT 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
                 sum(f1 * support) / sum(support), any_value(tot.n)::BIGINT FROM per CROSS JOIN tot
