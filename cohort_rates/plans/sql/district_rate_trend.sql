-- Rates per district and well-formed period, with the previous calendar period's rates.
WITH kept AS (
  SELECT *, CAST(substr(school_year, 1, 4) AS INTEGER) AS yr,
         CASE WHEN math_level IN (3, 4) THEN 1 ELSE 0 END AS math_pass,
         CASE WHEN reading_level IN (3, 4) THEN 1 ELSE 0 END AS reading_pass
  FROM outcomes
  WHERE regexp_full_match(school_year, '[0-9]{{4}}-[0-9]{{2}}')
    AND (CAST(substr(school_year, 1, 4) AS INTEGER) + 1) % 100 = CAST(substr(school_year, 6, 2) AS INTEGER)
    AND (status_code IS NULL OR status_code <> 'DSK') AND district_key IS NOT NULL
),
r AS (SELECT district_key, school_year, yr, avg(math_pass) AS mr, avg(reading_pass) AS rr FROM kept GROUP BY ALL)
SELECT c.district_key, c.school_year, c.mr AS math_rate, p.mr AS prev_math_rate, c.mr - p.mr AS math_change,
       c.rr AS reading_rate, p.rr AS prev_reading_rate, c.rr - p.rr AS reading_change
FROM r c LEFT JOIN r p ON p.district_key = c.district_key AND p.yr = c.yr - 1
