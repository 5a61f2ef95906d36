-- Each professor against the mean GPA of all sheets of the same courses.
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
  FROM cells),
graded AS (
  SELECT code, prof_name, CAST(printf('%.2f', pts / graded) AS DOUBLE) AS gpa
  FROM sums WHERE graded > 0 AND code <> ''),
usual AS (SELECT *, avg(gpa) OVER (PARTITION BY code) AS usual FROM graded),
found AS (
  SELECT prof_name, count(*) AS sheets, avg(gpa) AS avg_grade, avg(usual) AS usual_grade
  FROM usual WHERE prof_name <> '' GROUP BY prof_name)
SELECT *, CASE WHEN abs(avg_grade - usual_grade) < 0.000001 THEN 'typical'
  WHEN avg_grade > usual_grade THEN 'lenient' ELSE 'strict' END AS tendency
FROM found
