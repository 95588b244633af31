-- Report measures per non-null school with the school's current name and parent district,
-- and that district's current name; names from the latest version of each agency.
WITH cohort AS (
  SELECT *,
         CASE WHEN math_level IN (3, 4) THEN 1 ELSE 0 END AS math_pass,
         CASE WHEN reading_level IN (3, 4) THEN 1 ELSE 0 END AS reading_pass
  FROM outcomes
  WHERE school_year = '{period}' AND (status_code IS NULL OR status_code <> 'DSK')
),
strata AS (SELECT disability_code, avg(math_pass) AS sm, avg(reading_pass) AS sr FROM cohort GROUP BY disability_code),
t AS (
  SELECT c.school_key, CAST(count(*) AS DOUBLE) AS n, sum(math_pass) AS mc, sum(reading_pass) AS rc,
         avg(math_pass) AS mr, avg(reading_pass) AS rr, avg(s.sm) AS me, avg(s.sr) AS re
  FROM cohort c JOIN strata s ON c.disability_code IS NOT DISTINCT FROM s.disability_code
  GROUP BY c.school_key
),
latest AS (
  SELECT agency_key, agency_name, agency_type, parent_key FROM (
    SELECT *, row_number() OVER (PARTITION BY agency_key
                                 ORDER BY updated_at DESC, agency_name DESC NULLS LAST,
                                          agency_type DESC NULLS LAST, parent_key DESC NULLS LAST) AS pos
    FROM agencies
  ) WHERE pos = 1
),
schools AS (SELECT agency_key, agency_name, parent_key FROM latest WHERE agency_type = 'school')
SELECT t.school_key, sc.agency_name AS school_name, sc.parent_key AS district_key, d.agency_name AS district_name,
       CAST(n AS BIGINT) AS total, CAST(mc AS BIGINT) AS math_count, CAST(rc AS BIGINT) AS reading_count,
       mr AS math_rate, rr AS reading_rate, me AS math_expected, re AS reading_expected,
       CASE WHEN n = 0 THEN NULL WHEN mr = 0 THEN 0.0 ELSE greatest(0.0, (n / (n + 1.115e0 * 1.115e0)) * (mr + 1.115e0 * 1.115e0 / (2 * n) - 1.115e0 * sqrt(mr * (1 - mr) / n + 1.115e0 * 1.115e0 / (4 * n * n)))) END AS math_lower,
       CASE WHEN n = 0 THEN NULL WHEN rr = 0 THEN 0.0 ELSE greatest(0.0, (n / (n + 1.115e0 * 1.115e0)) * (rr + 1.115e0 * 1.115e0 / (2 * n) - 1.115e0 * sqrt(rr * (1 - rr) / n + 1.115e0 * 1.115e0 / (4 * n * n)))) END AS reading_lower
FROM t
LEFT JOIN schools sc ON sc.agency_key = t.school_key
LEFT JOIN latest d ON d.agency_key = sc.parent_key
WHERE t.school_key IS NOT NULL
ORDER BY t.school_key
