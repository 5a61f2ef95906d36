-- Rule-based answers: course card, ranked lists, no-data and help rows.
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
stats AS (SELECT course_code, prof_name, CAST(sum(h) AS DOUBLE) / CAST(100 * count(h) AS DOUBLE) AS avg_grade,
            count(*) AS samples FROM gpa GROUP BY course_code, prof_name),
q AS (SELECT DISTINCT query_id, query FROM questions),
t AS (SELECT query_id, lower(regexp_replace(query, '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g')) AS t FROM q),
c AS (SELECT query_id, t, NULLIF(regexp_extract(upper(t), '([A-Z]{2,3}[0-9]{3}[A-Z]?)', 1), '') AS code FROM t),
i AS (SELECT *, CASE WHEN code IS NOT NULL THEN 'course_query'
    WHEN contains(t, 'how many') THEN 'grade_count'
    WHEN contains(t, 'good grading') OR contains(t, 'best grading') OR contains(t, 'easy grading')
      OR contains(t, 'a centric') OR contains(t, 'high average') OR contains(t, 'average above')
      OR contains(t, 'average over') OR contains(t, 'average grading of') THEN 'high_grade_courses'
    WHEN contains(t, 'ai') OR contains(t, 'ml') OR contains(t, 'machine learning')
      OR contains(t, 'artificial intelligence') OR contains(t, 'data science') THEN 'ai_ml_courses'
    ELSE 'unknown' END AS intent FROM c),
labels AS (SELECT query_id, intent, CASE WHEN intent = 'course_query' THEN code END AS code,
  CASE WHEN intent = 'high_grade_courses'
    THEN coalesce(TRY_CAST(NULLIF(regexp_extract(t, '([0-9]+(\.[0-9]+)?)', 1), '') AS DOUBLE), 8.0) END AS threshold
  FROM i),
firsts AS (SELECT upper(replace(course_code, ' ', '')) AS code, course_title,
             row_number() OVER (PARTITION BY upper(replace(course_code, ' ', '')) ORDER BY id) AS rn
           FROM grade_sheets),
top10 AS (SELECT row_number() OVER (ORDER BY avg_grade DESC NULLS LAST, course_code, prof_name) AS r, *
          FROM stats ORDER BY r LIMIT 10),
subj AS (SELECT row_number() OVER (ORDER BY avg_grade DESC NULLS LAST, course_code, prof_name) AS r, s.*
         FROM stats s LEFT JOIN firsts f ON f.code = upper(replace(s.course_code, ' ', '')) AND f.rn = 1
         WHERE regexp_matches(lower(f.course_title), 'ai|ml|machine learning|deep learning|data science')
         ORDER BY r LIMIT 10),
m AS (SELECT l.code, s.prof_name, s.avg_grade, s.samples,
        row_number() OVER (PARTITION BY l.code ORDER BY s.course_code, s.prof_name) AS rn
      FROM (SELECT DISTINCT code FROM labels WHERE code IS NOT NULL) l JOIN stats s ON upper(s.course_code) = l.code),
ans AS (
  SELECT l.query_id, l.intent, CASE WHEN m.code IS NULL THEN 'no_data' ELSE 'ok' END AS status, 1 AS rank,
    l.code AS course_code, m.prof_name, m.avg_grade, m.samples
  FROM labels l LEFT JOIN m ON m.code = l.code AND m.rn = 1 WHERE l.intent = 'course_query'
  UNION ALL
  SELECT l.query_id, l.intent, CASE WHEN t.r IS NULL THEN 'no_data' ELSE 'ok' END, coalesce(t.r, 1),
    t.course_code, t.prof_name, t.avg_grade, t.samples
  FROM labels l LEFT JOIN top10 t ON t.avg_grade >= l.threshold WHERE l.intent = 'high_grade_courses'
  UNION ALL
  SELECT l.query_id, l.intent, CASE WHEN s.r IS NULL THEN 'no_data' ELSE 'ok' END, coalesce(s.r, 1),
    s.course_code, s.prof_name, s.avg_grade, s.samples
  FROM labels l LEFT JOIN subj s ON true WHERE l.intent = 'ai_ml_courses'
  UNION ALL
  SELECT query_id, intent, 'help', 1, NULL, NULL, NULL, NULL FROM labels WHERE intent IN ('grade_count', 'unknown'))
SELECT query_id, intent, status, CAST(rank AS INTEGER) AS rank, course_code, prof_name, avg_grade, samples FROM ans
