-- Deterministic advice text per course from its summary card.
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
  FROM sums),
stats AS (SELECT course_code, prof_name, CAST(sum(h) AS DOUBLE) / CAST(100 * count(h) AS DOUBLE) AS avg_grade
          FROM gpa GROUP BY course_code, prof_name),
sg AS (SELECT upper(replace(course_code, ' ', '')) AS code, avg_grade,
         row_number() OVER (PARTITION BY upper(replace(course_code, ' ', '')) ORDER BY course_code, prof_name) AS rn
       FROM stats),
grade AS (SELECT code, CAST(printf('%.2f', avg_grade) AS DOUBLE) AS avg_grade FROM sg WHERE rn = 1),
fo AS (SELECT upper(replace(course_code, ' ', '')) AS code, course_title, prof_name, semester, year,
         row_number() OVER (PARTITION BY upper(replace(course_code, ' ', '')) ORDER BY id) AS rn
       FROM grade_sheets),
rk AS (SELECT upper(replace(interaction_type, ' ', '')) AS code,
         TRY_CAST(NULLIF(regexp_extract(overall_star, '^[\t\n\x0B\f\r\x{85}\pZ]*([+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?)[\t\n\x0B\f\r\x{85}\pZ]*$', 1), '') AS DOUBLE) AS x, NULLIF(regexp_extract(overall_star, '^[\t\n\x0B\f\r\x{85}\pZ]*([+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?)[\t\n\x0B\f\r\x{85}\pZ]*$', 1), '') AS t FROM course_reviews),
rd AS (SELECT code, CASE WHEN isfinite(x) THEN CAST(t AS DECIMAL(20, 8)) END AS star FROM rk),
ra AS (SELECT code, CAST(sum(star) * 100000000 AS HUGEINT) AS u, count(star) AS n FROM rd GROUP BY 1),
rating AS (SELECT code, sign(u) * (abs(u) // (n * 1000000) + CASE WHEN 2 * (abs(u) % (n * 1000000)) > n * 1000000
             OR (2 * (abs(u) % (n * 1000000)) = n * 1000000 AND (abs(u) // (n * 1000000)) % 2 = 1) THEN 1 ELSE 0 END) / 100.0 AS avg_star
           FROM ra WHERE n > 0),
fr AS (SELECT upper(replace(interaction_type, ' ', '')) AS code, id, review,
         row_number() OVER (PARTITION BY upper(replace(interaction_type, ' ', '')) ORDER BY id) AS rank
       FROM course_reviews WHERE regexp_matches(review, '[^\t\n\x0B\f\r\x{85}\pZ]')),
lists AS (SELECT code, list(review ORDER BY rank) AS reviews FROM fr WHERE rank <= 5 GROUP BY code),
codes AS (SELECT upper(replace(course_code, ' ', '')) AS code FROM grade_sheets
          UNION SELECT upper(replace(interaction_type, ' ', '')) FROM course_reviews),
summary AS (
SELECT c.code AS course_code, c.code || ' - ' || coalesce(fo.course_title, 'N/A') AS course,
  coalesce(fo.prof_name, 'Unknown') AS prof,
  coalesce(fo.semester, 'N/A') || ' (' || coalesce(fo.year, 'N/A') || ')' AS semester,
  grade.avg_grade, rating.avg_star, coalesce(lists.reviews, []::VARCHAR[]) AS reviews
FROM codes c LEFT JOIN fo ON fo.code = c.code AND fo.rn = 1 LEFT JOIN grade ON grade.code = c.code
  LEFT JOIN rating ON rating.code = c.code LEFT JOIN lists ON lists.code = c.code
WHERE coalesce(c.code, '') <> ''),
advice AS (
  SELECT course_code,
    course || ', taught by ' || prof || '.' || chr(10) ||
    'Mean grade: ' || coalesce(CAST(avg_grade AS VARCHAR), 'N/A') || '. Mean rating: ' ||
      coalesce(CAST(avg_star AS VARCHAR), 'N/A') || ' out of 5.' || chr(10) ||
    CASE WHEN len(reviews) > 0 THEN 'What students said:' || chr(10) ||
      array_to_string(list_transform(reviews, lambda r: '- ' || r), chr(10)) || chr(10) ELSE '' END ||
    'Advice: weigh the workload and prerequisites before enrolling.' AS advice
  FROM summary)
SELECT course_code, advice FROM advice
