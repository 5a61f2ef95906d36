-- Best ten stats rows whose first sheet's title names an AI subject, any case.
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
  FROM sums), stats AS (
  SELECT coalesce(course_code, '') AS course_code, coalesce(prof_name, '') AS prof_name,
    CAST(sum(h) AS DOUBLE) / CAST(100 * count(h) AS DOUBLE) AS avg_grade, count(*) AS samples
  FROM gpa GROUP BY 1, 2),
firsts AS (SELECT upper(replace(course_code, ' ', '')) AS code, course_title,
             row_number() OVER (PARTITION BY upper(replace(course_code, ' ', '')) ORDER BY id) AS rn
           FROM grade_sheets),
titled AS (SELECT s.*, f.course_title FROM stats s
           LEFT JOIN firsts f ON f.code = upper(replace(s.course_code, ' ', '')) AND f.rn = 1)
SELECT CAST(row_number() OVER (ORDER BY avg_grade DESC NULLS LAST, course_code, prof_name) AS INTEGER) AS rank,
  course_code, prof_name, avg_grade, samples, course_title
FROM titled WHERE regexp_matches(lower(course_title), 'ai|ml|machine learning|deep learning|data science')
ORDER BY rank LIMIT 10
