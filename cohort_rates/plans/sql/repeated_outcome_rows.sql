-- Full outcome rows that occur more than once.
SELECT school_year, student_key, district_key, school_key, reading_level, disability_code, math_level, status_code, test_date, loaded_at, CAST(count(*) AS BIGINT) AS copies
FROM outcomes GROUP BY ALL HAVING count(*) > 1
