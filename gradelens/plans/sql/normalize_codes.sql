-- Compact, trimmed and upper-cased spellings of each sheet's course code.
SELECT id, course_code, upper(replace(course_code, ' ', '')) AS code_compact,
  upper(regexp_replace(course_code, '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g')) AS code_trim,
  upper(course_code) AS code_upper
FROM grade_sheets
