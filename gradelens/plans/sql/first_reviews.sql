-- First five written reviews per compact interaction_type, by id.
WITH k AS (
  SELECT upper(replace(interaction_type, ' ', '')) AS course_code, id, review,
    row_number() OVER (PARTITION BY upper(replace(interaction_type, ' ', '')) ORDER BY id) AS rank
  FROM course_reviews
  WHERE coalesce(upper(replace(interaction_type, ' ', '')), '') <> '' AND regexp_matches(review, '[^\t\n\x0B\f\r\x{85}\pZ]'))
SELECT course_code, CAST(rank AS INTEGER) AS rank, id, review FROM k WHERE rank <= 5
