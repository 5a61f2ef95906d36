-- Distinct compact course codes.
SELECT DISTINCT upper(replace(course_code, ' ', '')) AS course_code FROM grade_sheets
WHERE coalesce(upper(replace(course_code, ' ', '')), '') <> ''
