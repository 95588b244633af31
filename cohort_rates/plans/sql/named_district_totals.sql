-- Directory rows with their district's cohort total.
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
SELECT d.district_key, d.agency_name, CAST(t.total AS BIGINT) AS total
FROM directory d JOIN totals t ON d.district_key = t.district_key
