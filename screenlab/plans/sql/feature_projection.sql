-- Key, features and label of current screenings.
WITH cur AS (
  SELECT * FROM screenings
  QUALIFY row_number() OVER (PARTITION BY screening_id ORDER BY ingested_at DESC) = 1
)
SELECT screening_id, glucose, insulin, bmi, age, outcome FROM cur
