-- Expected rates of one period from the code pass rates of a base period.
WITH target AS (
  SELECT * FROM outcomes WHERE school_year = '{period}' AND (status_code IS NULL OR status_code <> 'DSK')
),
base AS (
  SELECT disability_code,
         avg(CASE WHEN math_level IN (3, 4) THEN 1 ELSE 0 END) AS bm,
         avg(CASE WHEN reading_level IN (3, 4) THEN 1 ELSE 0 END) AS br
  FROM outcomes WHERE school_year = '{base_period}' AND (status_code IS NULL OR status_code <> 'DSK')
  GROUP BY disability_code
)
SELECT t.district_key, CAST(count(b.bm) AS BIGINT) AS covered, avg(b.bm) AS math_expected, avg(b.br) AS reading_expected
FROM target t LEFT JOIN base b ON t.disability_code IS NOT DISTINCT FROM b.disability_code
GROUP BY t.district_key
