-- Rows, distinct students and surplus per district.
WITH cohort AS (
  SELECT *,
         CASE WHEN math_level IN (3, 4) THEN 1 ELSE 0 END AS math_pass,
         CASE WHEN reading_level IN (3, 4) THEN 1 ELSE 0 END AS reading_pass
  FROM outcomes
  WHERE school_year = '{period}' AND (status_code IS NULL OR status_code <> 'DSK')
)
SELECT district_key, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT student_key) AS BIGINT) AS students,
       CAST(count(*) - count(DISTINCT student_key) AS BIGINT) AS surplus
FROM cohort GROUP BY district_key
