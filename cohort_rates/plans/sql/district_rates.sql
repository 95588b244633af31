-- Pass rates per district over all cohort rows.
WITH cohort AS (
  SELECT *,
         CASE WHEN math_level IN (3, 4) THEN 1 ELSE 0 END AS math_pass,
         CASE WHEN reading_level IN (3, 4) THEN 1 ELSE 0 END AS reading_pass
  FROM outcomes
  WHERE school_year = '{period}' AND (status_code IS NULL OR status_code <> 'DSK')
)
SELECT district_key, avg(math_pass) AS math_rate, avg(reading_pass) AS reading_rate
FROM cohort GROUP BY district_key
