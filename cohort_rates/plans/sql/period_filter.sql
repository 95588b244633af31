-- Outcome rows of one period, exact label match.
SELECT school_year, student_key, district_key, school_key, reading_level, disability_code, math_level, status_code, test_date, loaded_at FROM outcomes WHERE school_year = '{period}'
