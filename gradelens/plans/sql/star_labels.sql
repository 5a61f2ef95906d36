-- Training and evaluation sentiment classes from the star text, one row per id.
WITH s AS (SELECT DISTINCT id, overall_star FROM course_reviews),
v AS (SELECT *, TRY_CAST(NULLIF(regexp_extract(overall_star, '^[\t\n\x0B\f\r\x{85}\pZ]*([+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?)[\t\n\x0B\f\r\x{85}\pZ]*$', 1), '') AS DOUBLE) AS x FROM s),
f AS (SELECT *, CASE WHEN isfinite(x) THEN x END AS val FROM v)
SELECT id, overall_star,
  CAST(CASE WHEN val IS NULL THEN 1 WHEN trunc(val) <= 2 THEN 0 WHEN trunc(val) = 3 THEN 1 ELSE 2 END AS INTEGER) AS train_label,
  CASE WHEN overall_star IS NULL OR overall_star = '' THEN NULL WHEN val >= 4 THEN 'POSITIVE'
       WHEN val <= 2 THEN 'NEGATIVE' ELSE 'NEUTRAL' END AS eval_label
FROM f
