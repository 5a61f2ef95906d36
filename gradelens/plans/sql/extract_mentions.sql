-- First course code and first number of each question.
SELECT DISTINCT query_id, NULLIF(regexp_extract(upper(query), '([A-Z]{2,3}[0-9]{3}[A-Z]?)', 1), '') AS code,
  coalesce(TRY_CAST(NULLIF(regexp_extract(query, '([0-9]+(\.[0-9]+)?)', 1), '') AS DOUBLE), 8.0) AS number
FROM questions
