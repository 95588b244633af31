-- Outcome rows whose status is not exactly DSK, null status kept.
SELECT school_year, student_key, district_key, school_key, reading_level, disability_code, math_level, status_code, test_date, loaded_at FROM outcomes WHERE status_code IS NULL OR status_code <> 'DSK'
