-- Report measures of two periods per directory district, side by side, with the change
-- (later minus earlier); a district with cohort rows in only one period has nulls on the other side.
WITH cohort AS (
  SELECT *,
         CASE WHEN math_level IN (3, 4) THEN 1 ELSE 0 END AS math_pass,
         CASE WHEN reading_level IN (3, 4) THEN 1 ELSE 0 END AS reading_pass
  FROM outcomes
  WHERE school_year IN ('{from_period}', '{to_period}') AND (status_code IS NULL OR status_code <> 'DSK')
),
strata AS (
  SELECT school_year, disability_code, avg(math_pass) AS sm, avg(reading_pass) AS sr
  FROM cohort GROUP BY school_year, disability_code
),
t AS (
  SELECT c.school_year, c.district_key, CAST(count(*) AS DOUBLE) AS n, sum(math_pass) AS mc, sum(reading_pass) AS rc,
         avg(math_pass) AS mr, avg(reading_pass) AS rr, avg(s.sm) AS me, avg(s.sr) AS re
  FROM cohort c JOIN strata s ON c.disability_code IS NOT DISTINCT FROM s.disability_code AND c.school_year = s.school_year
  GROUP BY c.school_year, c.district_key
),
m AS (
  SELECT school_year, district_key, CAST(n AS BIGINT) AS total, CAST(mc AS BIGINT) AS math_count,
         CAST(rc AS BIGINT) AS reading_count, mr AS math_rate, rr AS reading_rate, me AS math_expected, re AS reading_expected,
         CASE WHEN n = 0 THEN NULL WHEN mr = 0 THEN 0.0 ELSE greatest(0.0, (n / (n + 1.115e0 * 1.115e0)) * (mr + 1.115e0 * 1.115e0 / (2 * n) - 1.115e0 * sqrt(mr * (1 - mr) / n + 1.115e0 * 1.115e0 / (4 * n * n)))) END AS math_lower,
         CASE WHEN n = 0 THEN NULL WHEN rr = 0 THEN 0.0 ELSE greatest(0.0, (n / (n + 1.115e0 * 1.115e0)) * (rr + 1.115e0 * 1.115e0 / (2 * n) - 1.115e0 * sqrt(rr * (1 - rr) / n + 1.115e0 * 1.115e0 / (4 * n * n)))) END AS reading_lower
  FROM t
),
a AS (SELECT * FROM m WHERE school_year = '{from_period}'),
b AS (SELECT * FROM m WHERE school_year = '{to_period}'),
both_sides AS (
  SELECT coalesce(a.district_key, b.district_key) AS district_key,
         a.total AS total_from, b.total AS total_to, b.total - a.total AS total_change,
         a.math_count AS math_count_from, b.math_count AS math_count_to, b.math_count - a.math_count AS math_count_change,
         a.reading_count AS reading_count_from, b.reading_count AS reading_count_to, b.reading_count - a.reading_count AS reading_count_change,
         a.math_rate AS math_rate_from, b.math_rate AS math_rate_to, b.math_rate - a.math_rate AS math_rate_change,
         a.reading_rate AS reading_rate_from, b.reading_rate AS reading_rate_to, b.reading_rate - a.reading_rate AS reading_rate_change,
         a.math_expected AS math_expected_from, b.math_expected AS math_expected_to, b.math_expected - a.math_expected AS math_expected_change,
         a.reading_expected AS reading_expected_from, b.reading_expected AS reading_expected_to, b.reading_expected - a.reading_expected AS reading_expected_change,
         a.math_lower AS math_lower_from, b.math_lower AS math_lower_to, b.math_lower - a.math_lower AS math_lower_change,
         a.reading_lower AS reading_lower_from, b.reading_lower AS reading_lower_to, b.reading_lower - a.reading_lower AS reading_lower_change
  FROM a FULL OUTER JOIN b ON a.district_key IS NOT DISTINCT FROM b.district_key
),
directory AS (
  SELECT agency_key AS district_key, agency_name FROM agencies
  WHERE agency_key IN (SELECT district_key FROM facts)
)
SELECT d.district_key, d.agency_name, '{from_period}' AS from_period, '{to_period}' AS to_period,
       s.* EXCLUDE (district_key)
FROM directory d JOIN both_sides s ON d.district_key = s.district_key
ORDER BY d.district_key
