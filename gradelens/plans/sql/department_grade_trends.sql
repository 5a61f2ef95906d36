-- Sheets, students and student-weighted mean grade per department and year.
WITH cells AS (
  SELECT id, course_code, prof_name, year,
    CAST(NULLIF(regexp_extract(COLUMNS('^n_'), '^[\t\n\x0B\f\r\x{85}\pZ]*([0-9]+(\.[0-9]+)?)[\t\n\x0B\f\r\x{85}\pZ]*$', 1), '') AS DOUBLE)
  FROM grade_sheets),
sums AS (
  SELECT id, upper(replace(course_code, ' ', '')) AS code, prof_name,
    coalesce(regexp_extract(year, '^[\t\n\x0B\f\r\x{85}\pZ]*([0-9]{4})', 1), '') AS year,
    coalesce(n_a_star,0)+coalesce(n_a,0)+coalesce(n_b_plus,0)+coalesce(n_b,0)+coalesce(n_c_plus,0)
      +coalesce(n_c,0)+coalesce(n_d_plus,0)+coalesce(n_d,0)+coalesce(n_e,0)+coalesce(n_f,0) AS graded,
    coalesce(n_s,0)+coalesce(n_s_hat,0)+coalesce(n_x,0) AS ungraded,
    10*coalesce(n_a_star,0)+10*coalesce(n_a,0)+9*coalesce(n_b_plus,0)+8*coalesce(n_b,0)+7*coalesce(n_c_plus,0)
      +6*coalesce(n_c,0)+5*coalesce(n_d_plus,0)+4*coalesce(n_d,0)+2*coalesce(n_e,0) AS pts
  FROM cells)
SELECT coalesce(regexp_extract(code, '^[A-Z]*'), '') AS department, year, count(*) AS sheets,
  sum(graded + ungraded) AS students, CASE WHEN sum(graded) > 0 THEN sum(pts) / sum(graded) END AS mean_grade
FROM sums GROUP BY ALL
