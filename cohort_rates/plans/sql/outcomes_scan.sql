-- The seven report columns of every outcome row.
SELECT school_year, student_key, district_key, school_key, reading_level, disability_code, math_level FROM outcomes
