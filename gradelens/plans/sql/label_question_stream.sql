-- Streamed intents: the same rules, one row per query id.
WITH q AS (SELECT DISTINCT query_id, query FROM questions),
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
  FROM i)
SELECT * FROM labels
