-- Each cohort row with the cohort-wide pass rates of its code.
WITH cohort AS (
  SELECT *,
         CASE WHEN math_level IN (3, 4) THEN 1 ELSE 0 END AS math_pass,
         CASE WHEN reading_level IN (3, 4) THEN 1 ELSE 0 END AS reading_pass
  FROM outcomes
  WHERE school_year = '{period}' AND (status_code IS NULL OR status_code <> 'DSK')
),
strata AS (SELECT disability_code, avg(math_pass) AS sm, avg(reading_pass) AS sr FROM cohort GROUP BY disability_code)
SELECT c.student_key, c.district_key, c.disability_code, s.sm AS stratum_math_rate, s.sr AS stratum_reading_rate
FROM cohort c JOIN strata s ON c.disability_code IS NOT DISTINCT FROM s.disability_code
