-- Districts the report drops, by side.
WITH cohort AS (
  SELECT *,
         CASE WHEN math_level IN (3, 4) THEN 1 ELSE 0 END AS math_pass,
         CASE WHEN reading_level IN (3, 4) THEN 1 ELSE 0 END AS reading_pass
  FROM outcomes
  WHERE school_year = '{period}' AND (status_code IS NULL OR status_code <> 'DSK')
),
directory AS (
  SELECT agency_key AS district_key, agency_name FROM agencies
  WHERE agency_key IN (SELECT district_key FROM facts)
),
totals AS (SELECT district_key, count(*) AS total FROM cohort GROUP BY district_key)
SELECT district_key, 'cohort_only' AS side, CAST(total AS BIGINT) AS rows FROM totals
WHERE district_key IS NOT NULL AND district_key NOT IN (SELECT district_key FROM directory)
UNION ALL
SELECT DISTINCT district_key, 'directory_only' AS side, CAST(0 AS BIGINT) AS rows FROM directory
WHERE district_key NOT IN (SELECT district_key FROM totals WHERE district_key IS NOT NULL)
UNION ALL
SELECT district_key, 'null_district' AS side, CAST(total AS BIGINT) AS rows FROM totals WHERE district_key IS NULL
