-- Exact mean valid star per compact interaction_type, rounded half-even to 2 places (strict).
WITH k AS (
  SELECT upper(replace(interaction_type, ' ', '')) AS course_code,
    TRY_CAST(NULLIF(regexp_extract(overall_star, '^[\t\n\x0B\f\r\x{85}\pZ]*([+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?)[\t\n\x0B\f\r\x{85}\pZ]*$', 1), '') AS DOUBLE) AS x, NULLIF(regexp_extract(overall_star, '^[\t\n\x0B\f\r\x{85}\pZ]*([+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?)[\t\n\x0B\f\r\x{85}\pZ]*$', 1), '') AS t
  FROM course_reviews WHERE coalesce(upper(replace(interaction_type, ' ', '')), '') <> ''),
d AS (SELECT course_code, CASE WHEN isfinite(x) THEN CAST(t AS DECIMAL(20, 8)) END AS star FROM k),
a AS (SELECT course_code, CAST(sum(star) * 100000000 AS HUGEINT) AS u, count(star) AS n, count(*) AS rows
      FROM d GROUP BY 1),
q AS (SELECT course_code, n, rows, abs(u) // (n * 1000000) AS whole, abs(u) % (n * 1000000) AS rem,
        n * 1000000 AS den, sign(u) AS sg FROM a WHERE n > 0)
SELECT a.course_code, CASE WHEN a.n > 0 AND a.n = a.rows THEN
    sg * (whole + CASE WHEN 2 * rem > den OR (2 * rem = den AND whole % 2 = 1) THEN 1 ELSE 0 END) / 100.0 END AS avg_star
FROM a LEFT JOIN q USING (course_code)
