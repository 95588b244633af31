-- Rows and passes per (district, exact code).
WITH cohort AS (
  SELECT *,
         CASE WHEN math_level IN (3, 4) THEN 1 ELSE 0 END AS math_pass,
         CASE WHEN reading_level IN (3, 4) THEN 1 ELSE 0 END AS reading_pass
  FROM outcomes
  WHERE school_year = '{period}' AND (status_code IS NULL OR status_code <> 'DSK')
)
SELECT district_key, disability_code, CAST(count(*) AS BIGINT) AS rows,
       CAST(sum(math_pass) AS BIGINT) AS math_passes, CAST(sum(reading_pass) AS BIGINT) AS reading_passes
FROM cohort GROUP BY district_key, disability_code
