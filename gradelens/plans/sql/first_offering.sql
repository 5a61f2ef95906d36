-- Smallest-id sheet of each compact course code.
WITH k AS (
  SELECT upper(replace(course_code, ' ', '')) AS code, id, course_title, prof_name, semester, year,
    row_number() OVER (PARTITION BY upper(replace(course_code, ' ', '')) ORDER BY id) AS rn
  FROM grade_sheets WHERE coalesce(upper(replace(course_code, ' ', '')), '') <> '')
SELECT code AS course_code, id, course_title, prof_name, semester, year FROM k WHERE rn = 1
