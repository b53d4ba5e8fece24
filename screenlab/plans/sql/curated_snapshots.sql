-- The curated table rebuilt at every month's end, held against the current one.
WITH months AS (
  SELECT unnest(generate_series(date_trunc('month', min(ingested_at)), date_trunc('month', max(ingested_at)), INTERVAL 1 MONTH)) AS m
  FROM screenings
), snap AS (
  SELECT m, screening_id, ingested_at, outcome
  FROM months JOIN screenings ON ingested_at < m + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY m, screening_id ORDER BY ingested_at DESC) = 1
), cur AS (
  SELECT screening_id, ingested_at AS newest, recorded_at FROM screenings
  QUALIFY row_number() OVER (PARTITION BY screening_id ORDER BY ingested_at DESC) = 1
)
SELECT m::DATE AS month_start, count(snap.screening_id) AS n_known, count(outcome) AS n_labelled,
       count(*) FILTER (outcome = 1) AS n_positive, count(*) FILTER (newest > ingested_at) AS n_outdated,
       count(*) FILTER (snap.screening_id IS NULL AND recorded_at < m + INTERVAL 1 MONTH) AS n_absent
FROM months CROSS JOIN cur LEFT JOIN snap USING (m, screening_id)
GROUP BY m
