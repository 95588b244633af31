-- Rows per district and report category present.
WITH cohort AS (
  SELECT *,
         CASE WHEN math_level IN (3, 4) THEN 1 ELSE 0 END AS math_pass,
         CASE WHEN reading_level IN (3, 4) THEN 1 ELSE 0 END AS reading_pass
  FROM outcomes
  WHERE school_year = '{period}' AND (status_code IS NULL OR status_code <> 'DSK')
),
cat AS (SELECT *, CASE WHEN disability_code IN ('A', 'OHI', 'EBD', 'LD', 'SL', 'CD', 'N') THEN disability_code
            WHEN disability_code IN ('H', 'V', 'OI', 'Y', 'TBI') THEN 'MISC' END AS category FROM cohort)
SELECT district_key, category, CAST(count(*) AS BIGINT) AS rows
FROM cat WHERE category IS NOT NULL GROUP BY district_key, category
