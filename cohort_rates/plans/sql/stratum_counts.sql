-- Cohort rows per exact disability code (null is a code of its own).
WITH cohort AS (
  SELECT *,
         CASE WHEN math_level IN (3, 4) THEN 1 ELSE 0 END AS math_pass,
         CASE WHEN reading_level IN (3, 4) THEN 1 ELSE 0 END AS reading_pass
  FROM outcomes
  WHERE school_year = '{period}' AND (status_code IS NULL OR status_code <> 'DSK')
)
SELECT disability_code, CAST(count(*) AS BIGINT) AS rows
FROM cohort GROUP BY disability_code
