-- District rates over rows with a level only.
WITH cohort AS (
  SELECT *,
         CASE WHEN math_level IN (3, 4) THEN 1 ELSE 0 END AS math_pass,
         CASE WHEN reading_level IN (3, 4) THEN 1 ELSE 0 END AS reading_pass
  FROM outcomes
  WHERE school_year = '{period}' AND (status_code IS NULL OR status_code <> 'DSK')
)
SELECT district_key, CAST(count(math_level) AS BIGINT) AS math_tested, CAST(count(reading_level) AS BIGINT) AS reading_tested,
       CASE WHEN count(math_level) > 0 THEN sum(CASE WHEN math_level IN (3, 4) THEN 1 ELSE 0 END) / count(math_level) END AS math_rate,
       CASE WHEN count(reading_level) > 0 THEN sum(CASE WHEN reading_level IN (3, 4) THEN 1 ELSE 0 END) / count(reading_level) END AS reading_rate
FROM cohort GROUP BY district_key
