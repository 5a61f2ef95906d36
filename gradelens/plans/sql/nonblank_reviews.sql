-- Reviews whose text holds a non-white-space character.
SELECT * FROM course_reviews WHERE regexp_matches(review, '[^\t\n\x0B\f\r\x{85}\pZ]')
