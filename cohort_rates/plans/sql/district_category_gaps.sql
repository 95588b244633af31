-- Per directory district and report category: rows, pass rates, the category's pass
-- rates over the whole cohort, the gaps and Wilson lower bounds (z = 1.115).
WITH cohort AS (
  SELECT *,
         CASE WHEN math_level IN (3, 4) THEN 1 ELSE 0 END AS math_pass,
         CASE WHEN reading_level IN (3, 4) THEN 1 ELSE 0 END AS reading_pass,
         CASE WHEN disability_code = 'A' THEN 'A'
              WHEN disability_code = 'OHI' THEN 'OHI'
              WHEN disability_code = 'EBD' THEN 'EBD'
              WHEN disability_code = 'LD' THEN 'LD'
              WHEN disability_code = 'SL' THEN 'SL'
              WHEN disability_code = 'CD' THEN 'CD'
              WHEN disability_code = 'N' THEN 'N'
              WHEN disability_code IN ('H', 'V', 'OI', 'Y', 'TBI') THEN 'MISC' END AS category
  FROM outcomes
  WHERE school_year = '{period}' AND (status_code IS NULL OR status_code <> 'DSK')
),
overall AS (
  SELECT category, avg(math_pass) AS sm, avg(reading_pass) AS sr FROM cohort WHERE category IS NOT NULL GROUP BY category
),
per AS (
  SELECT district_key, category, count(*) AS n, avg(math_pass) AS mr, avg(reading_pass) AS rr
  FROM cohort WHERE category IS NOT NULL GROUP BY district_key, category
),
directory AS (
  SELECT agency_key AS district_key, agency_name FROM agencies
  WHERE agency_key IN (SELECT district_key FROM facts)
)
SELECT d.district_key, d.agency_name, p.category, CAST(p.n AS BIGINT) AS rows,
       p.mr AS math_rate, p.rr AS reading_rate, o.sm AS statewide_math_rate, o.sr AS statewide_reading_rate,
       p.mr - o.sm AS math_gap, p.rr - o.sr AS reading_gap,
       CASE WHEN p.mr = 0 THEN 0.0 ELSE greatest(0.0, (p.n / (p.n + 1.115e0 * 1.115e0)) * (p.mr + 1.115e0 * 1.115e0 / (2 * p.n) - 1.115e0 * sqrt(p.mr * (1 - p.mr) / p.n + 1.115e0 * 1.115e0 / (4 * p.n * p.n)))) END AS math_lower,
       CASE WHEN p.rr = 0 THEN 0.0 ELSE greatest(0.0, (p.n / (p.n + 1.115e0 * 1.115e0)) * (p.rr + 1.115e0 * 1.115e0 / (2 * p.n) - 1.115e0 * sqrt(p.rr * (1 - p.rr) / p.n + 1.115e0 * 1.115e0 / (4 * p.n * p.n)))) END AS reading_lower
FROM directory d JOIN per p ON d.district_key = p.district_key JOIN overall o ON o.category = p.category
ORDER BY d.district_key, p.category
