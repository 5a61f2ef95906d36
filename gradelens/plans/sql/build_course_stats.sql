-- Per raw (course_code, prof_name): exact mean of two-place sheet GPAs and sheet count.
WITH cells AS (
  SELECT id, course_code, prof_name,
    CAST(NULLIF(regexp_extract(COLUMNS('^n_'), '^[\t\n\x0B\f\r\x{85}\pZ]*([0-9]+(\.[0-9]+)?)[\t\n\x0B\f\r\x{85}\pZ]*$', 1), '') AS DOUBLE)
  FROM grade_sheets),
sums AS (
  SELECT id, course_code, prof_name,
    coalesce(n_a_star,0)+coalesce(n_a,0)+coalesce(n_b_plus,0)+coalesce(n_b,0)+coalesce(n_c_plus,0)
      +coalesce(n_c,0)+coalesce(n_d_plus,0)+coalesce(n_d,0)+coalesce(n_e,0)+coalesce(n_f,0) AS graded,
    10*coalesce(n_a_star,0)+10*coalesce(n_a,0)+9*coalesce(n_b_plus,0)+8*coalesce(n_b,0)+7*coalesce(n_c_plus,0)
      +6*coalesce(n_c,0)+5*coalesce(n_d_plus,0)+4*coalesce(n_d,0)+2*coalesce(n_e,0) AS pts
  FROM cells),
gpa AS (
  SELECT coalesce(course_code, '') AS course_code, coalesce(prof_name, '') AS prof_name,
    CASE WHEN graded > 0 THEN CAST(replace(printf('%.2f', pts / graded), '.', '') AS BIGINT) END AS h
  FROM sums)
SELECT course_code, prof_name,
  CAST(sum(h) AS DOUBLE) / CAST(100 * count(h) AS DOUBLE) AS avg_grade, count(*) AS samples
FROM gpa GROUP BY course_code, prof_name
