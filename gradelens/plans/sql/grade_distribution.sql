-- Students per grade and upper-cased raw course code, positive totals only.
WITH cells AS (
  SELECT id, course_code, course_title, prof_name, semester, year, CAST(NULLIF(regexp_extract(COLUMNS('^n_'), '^[\t\n\x0B\f\r\x{85}\pZ]*([0-9]+(\.[0-9]+)?)[\t\n\x0B\f\r\x{85}\pZ]*$', 1), '') AS DOUBLE)
  FROM grade_sheets), grades(col, grade, pos, chart_pos) AS (VALUES
  ('n_a_star', 'A*', 1, 2), ('n_a', 'A', 2, 1), ('n_b_plus', 'B+', 3, 4), ('n_b', 'B', 4, 3),
  ('n_c_plus', 'C+', 5, 6), ('n_c', 'C', 6, 5), ('n_d_plus', 'D+', 7, 8), ('n_d', 'D', 8, 7),
  ('n_e', 'E', 9, 9), ('n_f', 'F', 10, 10), ('n_s', 'S', 11, 11), ('n_s_hat', 'S^', 12, 12), ('n_x', 'X', 13, 13)),
long AS (UNPIVOT (SELECT upper(course_code) AS course_code, COLUMNS('^n_') FROM cells WHERE course_code IS NOT NULL)
         ON COLUMNS('^n_') INTO NAME col VALUE n)
SELECT course_code, grade, CAST(pos AS INTEGER) AS grade_pos, sum(n) AS students
FROM long JOIN grades USING (col) GROUP BY course_code, grade, pos HAVING sum(n) > 0
