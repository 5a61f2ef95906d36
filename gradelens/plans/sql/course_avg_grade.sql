-- Mean two-place sheet GPA per compact code, rounded half-even to 2 places.
WITH cells AS (
  SELECT id, course_code, course_title, prof_name, semester, year, CAST(NULLIF(regexp_extract(COLUMNS('^n_'), '^[\t\n\x0B\f\r\x{85}\pZ]*([0-9]+(\.[0-9]+)?)[\t\n\x0B\f\r\x{85}\pZ]*$', 1), '') AS DOUBLE)
  FROM grade_sheets), sums AS (
  SELECT *, coalesce(n_a_star,0)+coalesce(n_a,0)+coalesce(n_b_plus,0)+coalesce(n_b,0)+coalesce(n_c_plus,0)
      +coalesce(n_c,0)+coalesce(n_d_plus,0)+coalesce(n_d,0)+coalesce(n_e,0)+coalesce(n_f,0) AS graded,
    10*coalesce(n_a_star,0)+10*coalesce(n_a,0)+9*coalesce(n_b_plus,0)+8*coalesce(n_b,0)+7*coalesce(n_c_plus,0)
      +6*coalesce(n_c,0)+5*coalesce(n_d_plus,0)+4*coalesce(n_d,0)+2*coalesce(n_e,0) AS pts
  FROM cells),
gpa AS (
  SELECT *, CASE WHEN graded > 0 THEN CAST(replace(printf('%.2f', pts / graded), '.', '') AS BIGINT) END AS h
  FROM sums)
SELECT upper(replace(course_code, ' ', '')) AS course_code,
  round_even(CAST(sum(h) AS DOUBLE) / count(h), 0) / 100 AS avg_grade
FROM gpa WHERE coalesce(upper(replace(course_code, ' ', '')), '') <> ''
GROUP BY 1
