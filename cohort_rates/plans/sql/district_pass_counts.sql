-- Passing rows per district and measure.
WITH cohort AS (
  SELECT *,
         CASE WHEN math_level IN (3, 4) THEN 1 ELSE 0 END AS math_pass,
         CASE WHEN reading_level IN (3, 4) THEN 1 ELSE 0 END AS reading_pass
  FROM outcomes
  WHERE school_year = '{period}' AND (status_code IS NULL OR status_code <> 'DSK')
)
SELECT district_key, CAST(sum(math_pass) AS BIGINT) AS math_count, CAST(sum(reading_pass) AS BIGINT) AS reading_count
FROM cohort GROUP BY district_key
