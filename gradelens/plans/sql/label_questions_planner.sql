-- Planner action and argument of each question; word boundaries written out for RE2.
WITH q AS (SELECT DISTINCT query_id, query FROM questions),
c AS (SELECT query_id, query, lower(query) AS low,
  NULLIF(regexp_extract(query, '(?:^|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}])([A-Z]{2,3}[0-9]{3})(?:[^\pL\p{Nl}\p{Nd}\pM\p{Pc}]|$)', 1), '') AS code
  FROM q),
a AS (SELECT *, CASE WHEN code IS NOT NULL THEN 'get_course_info'
    WHEN contains(low, 'average grade') OR contains(low, 'avg grade') OR contains(low, 'grading') THEN 'get_top_courses'
    WHEN contains(low, 'ai') OR contains(low, 'machine learning') OR contains(low, 'ml') OR contains(low, 'data')
      OR contains(low, 'deep learning') THEN 'get_subject_courses'
    ELSE 'general' END AS action FROM c)
SELECT query_id, action,
  CASE WHEN action = 'get_course_info' THEN code WHEN action = 'get_subject_courses' THEN 'AI' END AS arg,
  CASE WHEN action = 'get_top_courses'
    THEN coalesce(TRY_CAST(NULLIF(regexp_extract(query, '([0-9]+(\.[0-9]+)?)', 1), '') AS DOUBLE), 8.0) END AS threshold
FROM a
