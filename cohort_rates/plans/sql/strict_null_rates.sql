-- District rates with null flags for missing levels, under both null policies.
WITH cohort AS (
  SELECT *,
         CASE WHEN math_level IN (3, 4) THEN 1 ELSE 0 END AS math_pass,
         CASE WHEN reading_level IN (3, 4) THEN 1 ELSE 0 END AS reading_pass
  FROM outcomes
  WHERE school_year = '{period}' AND (status_code IS NULL OR status_code <> 'DSK')
),
f AS (
  SELECT district_key,
         CASE WHEN math_level IS NULL THEN NULL WHEN math_level IN (3, 4) THEN 1 ELSE 0 END AS mf,
         CASE WHEN reading_level IS NULL THEN NULL WHEN reading_level IN (3, 4) THEN 1 ELSE 0 END AS rf
  FROM cohort
)
SELECT district_key, avg(mf) AS math_rate_skip, avg(rf) AS reading_rate_skip,
       CASE WHEN count(mf) = count(*) THEN avg(mf) END AS math_rate_strict,
       CASE WHEN count(rf) = count(*) THEN avg(rf) END AS reading_rate_strict
FROM f GROUP BY district_key
