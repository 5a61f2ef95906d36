-- All 13 grade totals per trimmed, upper-cased course code, zeros included, chart order.
WITH cells AS (
  SELECT id, course_code, course_title, prof_name, semester, year, CAST(NULLIF(regexp_extract(COLUMNS('^n_'), '^[\t\n\x0B\f\r\x{85}\pZ]*([0-9]+(\.[0-9]+)?)[\t\n\x0B\f\r\x{85}\pZ]*$', 1), '') AS DOUBLE)
  FROM grade_sheets), grades(col, grade, pos, chart_pos) AS (VALUES
  ('n_a_star', 'A*', 1, 2), ('n_a', 'A', 2, 1), ('n_b_plus', 'B+', 3, 4), ('n_b', 'B', 4, 3),
  ('n_c_plus', 'C+', 5, 6), ('n_c', 'C', 6, 5), ('n_d_plus', 'D+', 7, 8), ('n_d', 'D', 8, 7),
  ('n_e', 'E', 9, 9), ('n_f', 'F', 10, 10), ('n_s', 'S', 11, 11), ('n_s_hat', 'S^', 12, 12), ('n_x', 'X', 13, 13)),
keyed AS (SELECT upper(regexp_replace(course_code, '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g')) AS course_code, COLUMNS('^n_')
           FROM cells WHERE course_code IS NOT NULL),
long AS (SELECT * FROM keyed UNPIVOT INCLUDE NULLS (n FOR col IN (n_a_star, n_a, n_b_plus, n_b, n_c_plus, n_c, n_d_plus, n_d, n_e, n_f, n_s, n_s_hat, n_x))),
agg AS (SELECT course_code, col, coalesce(sum(n), 0) AS students FROM long GROUP BY 1, 2)
SELECT course_code, grade, CAST(chart_pos AS INTEGER) AS grade_pos, CAST(students AS DOUBLE) AS students
FROM agg JOIN grades USING (col)
