-- Rows and pass rates per period and category, NONE for other codes.
WITH cohort AS (
  SELECT *,
         CASE WHEN math_level IN (3, 4) THEN 1 ELSE 0 END AS math_pass,
         CASE WHEN reading_level IN (3, 4) THEN 1 ELSE 0 END AS reading_pass
  FROM outcomes
  WHERE school_year IS NOT NULL AND (status_code IS NULL OR status_code <> 'DSK')
),
c AS (SELECT *, coalesce(CASE WHEN disability_code IN ('A', 'OHI', 'EBD', 'LD', 'SL', 'CD', 'N') THEN disability_code
            WHEN disability_code IN ('H', 'V', 'OI', 'Y', 'TBI') THEN 'MISC' END, 'NONE') AS category FROM cohort)
SELECT school_year, category, CAST(count(*) AS BIGINT) AS rows, avg(math_pass) AS math_rate, avg(reading_pass) AS reading_rate
FROM c GROUP BY school_year, category
