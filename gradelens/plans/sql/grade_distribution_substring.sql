-- Grade totals per asked code over every sheet whose upper-cased code contains it.
WITH cells AS (
  SELECT id, course_code, CAST(NULLIF(regexp_extract(COLUMNS('^n_'), '^[\t\n\x0B\f\r\x{85}\pZ]*([0-9]+(\.[0-9]+)?)[\t\n\x0B\f\r\x{85}\pZ]*$', 1), '') AS DOUBLE)
  FROM grade_sheets),
grades(col, grade, pos) AS (VALUES
  ('n_a_star', 'A*', 2), ('n_a', 'A', 1), ('n_b_plus', 'B+', 4), ('n_b', 'B', 3),
  ('n_c_plus', 'C+', 6), ('n_c', 'C', 5), ('n_d_plus', 'D+', 8), ('n_d', 'D', 7),
  ('n_e', 'E', 9), ('n_f', 'F', 10), ('n_s', 'S', 11), ('n_s_hat', 'S^', 12), ('n_x', 'X', 13)),
terms AS (SELECT DISTINCT NULLIF(regexp_extract(upper(query), '([A-Z]{2,3}[0-9]{3}[A-Z]?)', 1), '') AS term FROM questions),
long AS (UNPIVOT (SELECT upper(course_code) AS code, COLUMNS('^n_') FROM cells WHERE course_code IS NOT NULL)
         ON COLUMNS('^n_') INTO NAME col VALUE n)
SELECT t.term, g.grade, CAST(g.pos AS INTEGER) AS grade_pos, sum(l.n) AS students
FROM terms t JOIN long l ON contains(l.code, t.term) JOIN grades g USING (col)
WHERE t.term IS NOT NULL GROUP BY t.term, g.grade, g.pos HAVING sum(l.n) > 0
