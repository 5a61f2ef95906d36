-- Reviews in the fixed schema keyed by the stripped, upper-cased gradeortopic.
SELECT id, coalesce(created_at, '') AS created_at, coalesce(prof_email, '') AS prof_name,
  coalesce(username, '') AS username, coalesce(review, '') AS review,
  coalesce(overall_star, '') AS overall_star,
  coalesce(upper(regexp_replace(gradeortopic, '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g')), '') AS course_code,
  coalesce(year, '') AS year, coalesce(upvotes, '') AS upvotes
FROM course_reviews
