-- Sheets with unreadable head-count cells, listing grades and raw texts in sheet order.
WITH grades(col, grade, pos, chart_pos) AS (VALUES
  ('n_a_star', 'A*', 1, 2), ('n_a', 'A', 2, 1), ('n_b_plus', 'B+', 3, 4), ('n_b', 'B', 4, 3),
  ('n_c_plus', 'C+', 5, 6), ('n_c', 'C', 6, 5), ('n_d_plus', 'D+', 7, 8), ('n_d', 'D', 8, 7),
  ('n_e', 'E', 9, 9), ('n_f', 'F', 10, 10), ('n_s', 'S', 11, 11), ('n_s_hat', 'S^', 12, 12), ('n_x', 'X', 13, 13)),
raw AS (UNPIVOT (SELECT id, course_code, COLUMNS('^n_') FROM grade_sheets)
        ON COLUMNS('^n_') INTO NAME col VALUE cell),
bad AS (SELECT id, course_code, grade, pos, cell FROM raw JOIN grades USING (col)
        WHERE NOT regexp_matches(cell, '^[\t\n\x0B\f\r\x{85}\pZ]*([0-9]+(\.[0-9]+)?)?[\t\n\x0B\f\r\x{85}\pZ]*$'))
SELECT id, any_value(course_code) AS course_code, list(grade ORDER BY pos) AS bad_grades,
  list(cell ORDER BY pos) AS bad_values
FROM bad GROUP BY id
