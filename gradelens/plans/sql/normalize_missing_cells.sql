-- NULL and missing-value tokens become the empty string in every text column.
SELECT id, CASE WHEN COLUMNS(* EXCLUDE (id)) IS NULL OR COLUMNS(* EXCLUDE (id)) IN
  ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
   '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN '' ELSE COLUMNS(* EXCLUDE (id)) END
FROM course_reviews
