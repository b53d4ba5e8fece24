-- Exact best root split of one regularised boosting step over all feature rows.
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
), l AS (
  SELECT 1 AS pos, 'glucose' AS feature, glucose AS v, 0.5 - outcome AS g FROM fr
  UNION ALL SELECT 2, 'insulin', insulin, 0.5 - outcome FROM fr
  UNION ALL SELECT 3, 'bmi', bmi, 0.5 - outcome FROM fr
  UNION ALL SELECT 4, 'age', age, 0.5 - outcome FROM fr
), pv AS (
  SELECT pos, feature, v, count(*) AS n, sum(g) AS g FROM l WHERE v IS NOT NULL GROUP BY ALL
), c AS (
  SELECT *, sum(n) OVER w AS nl, sum(g) OVER w AS gl, lead(v) OVER (PARTITION BY pos ORDER BY v) AS next_v,
         sum(n) OVER (PARTITION BY pos) AS n_all, sum(g) OVER (PARTITION BY pos) AS g_all
  FROM pv WINDOW w AS (PARTITION BY pos ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), t AS (
  SELECT *, sign(gl) * greatest(abs(gl) - 0.85, 0) AS tl, sign(g_all - gl) * greatest(abs(g_all - gl) - 0.85, 0) AS tr,
         sign(g_all) * greatest(abs(g_all) - 0.85, 0) AS ta, 0.25 * nl AS hl, 0.25 * (n_all - nl) AS hr,
         0.25 * n_all AS ha
  FROM c WHERE next_v IS NOT NULL
), cand AS (
  SELECT feature, (v + next_v) / 2 AS threshold,
         tl * tl / (hl + 1) + tr * tr / (hr + 1) - ta * ta / (ha + 1) AS gain,
         -0.3 * tl / (hl + 1) AS left_leaf, -0.3 * tr / (hr + 1) AS right_leaf,
         nl::BIGINT AS n_left, (n_all - nl)::BIGINT AS n_right, pos
  FROM t WHERE hl >= 1 AND hr >= 1
), best AS (
  SELECT * FROM cand ORDER BY gain DESC, pos, threshold LIMIT 1
), root AS (
  SELECT -0.3 * sign(sum(0.5 - outcome)) * greatest(abs(sum(0.5 - outcome)) - 0.85, 0) / (0.25 * count(*) + 1) AS leaf
  FROM fr
)
SELECT feature, threshold, gain, left_leaf, right_leaf, n_left, n_right FROM best WHERE gain > 0 AND gain >= 5
UNION ALL
SELECT NULL, NULL, NULL, root.leaf, NULL, NULL, NULL FROM root
WHERE NOT EXISTS (SELECT 1 FROM best WHERE gain > 0 AND gain >= 5)
