-- Strict totals: a grade with any blank or unreadable cell in a course totals 0.
WITH grades(col, grade, pos, chart_pos) AS (VALUES
  ('n_a_star', 'A*', 1, 2), ('n_a', 'A', 2, 1), ('n_b_plus', 'B+', 3, 4), ('n_b', 'B', 4, 3),
  ('n_c_plus', 'C+', 5, 6), ('n_c', 'C', 6, 5), ('n_d_plus', 'D+', 7, 8), ('n_d', 'D', 8, 7),
  ('n_e', 'E', 9, 9), ('n_f', 'F', 10, 10), ('n_s', 'S', 11, 11), ('n_s_hat', 'S^', 12, 12), ('n_x', 'X', 13, 13)),
keyed AS (SELECT upper(course_code) AS course_code, COLUMNS('^n_') FROM grade_sheets WHERE course_code IS NOT NULL),
raw AS (SELECT * FROM keyed UNPIVOT INCLUDE NULLS (cell FOR col IN (n_a_star, n_a, n_b_plus, n_b, n_c_plus, n_c, n_d_plus, n_d, n_e, n_f, n_s, n_s_hat, n_x))),
typed AS (SELECT course_code, col,
  CAST(NULLIF(regexp_extract(cell, '^[\t\n\x0B\f\r\x{85}\pZ]*([0-9]+(\.[0-9]+)?)[\t\n\x0B\f\r\x{85}\pZ]*$', 1), '') AS DOUBLE) AS n,
  lower(regexp_replace(cell, '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g')) = 'nan' AS is_nan FROM raw),
agg AS (SELECT course_code, col,
  CASE WHEN bool_and(n IS NOT NULL OR coalesce(is_nan, false)) THEN coalesce(sum(n), 0) ELSE 0 END AS students
  FROM typed GROUP BY 1, 2)
SELECT course_code, grade, CAST(pos AS INTEGER) AS grade_pos, students
FROM agg JOIN grades USING (col) WHERE students > 0
