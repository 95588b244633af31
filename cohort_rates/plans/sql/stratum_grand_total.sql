-- Each code of the cohort beside the size of the whole cohort.
WITH cohort AS (
  SELECT *,
         CASE WHEN math_level IN (3, 4) THEN 1 ELSE 0 END AS math_pass,
         CASE WHEN reading_level IN (3, 4) THEN 1 ELSE 0 END AS reading_pass
  FROM outcomes
  WHERE school_year = '{period}' AND (status_code IS NULL OR status_code <> 'DSK')
)
SELECT DISTINCT disability_code, (SELECT CAST(count(*) AS BIGINT) FROM cohort) AS cohort_rows
FROM cohort
