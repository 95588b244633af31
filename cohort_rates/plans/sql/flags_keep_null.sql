-- The cohort with pass flags that stay null where the level is missing.
WITH cohort AS (
  SELECT *,
         CASE WHEN math_level IN (3, 4) THEN 1 ELSE 0 END AS math_pass,
         CASE WHEN reading_level IN (3, 4) THEN 1 ELSE 0 END AS reading_pass
  FROM outcomes
  WHERE school_year = '{period}' AND (status_code IS NULL OR status_code <> 'DSK')
)
SELECT school_year, student_key, district_key, school_key, reading_level, disability_code, math_level,
       CASE WHEN math_level IS NULL THEN NULL WHEN math_level IN (3, 4) THEN 1 ELSE 0 END AS math_pass,
       CASE WHEN reading_level IS NULL THEN NULL WHEN reading_level IN (3, 4) THEN 1 ELSE 0 END AS reading_pass
FROM cohort
