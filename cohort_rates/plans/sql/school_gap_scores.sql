-- Per non-null school: passes, passes expected from the cohort-wide rate of each row's
-- code, and (passes - expected) / sqrt(sum of rate * (1 - rate)); named from the latest
-- version of each agency.
WITH cohort AS (
  SELECT *,
         CASE WHEN math_level IN (3, 4) THEN 1 ELSE 0 END AS math_pass,
         CASE WHEN reading_level IN (3, 4) THEN 1 ELSE 0 END AS reading_pass
  FROM outcomes
  WHERE school_year = '{period}' AND (status_code IS NULL OR status_code <> 'DSK')
),
strata AS (
  SELECT disability_code, avg(math_pass) AS sm, avg(reading_pass) AS sr FROM cohort GROUP BY disability_code
),
per_school AS (
  SELECT c.school_key, count(*) AS total,
         sum(math_pass) AS math_count, sum(s.sm) AS me, sum(s.sm * (1 - s.sm)) AS mv,
         sum(reading_pass) AS reading_count, sum(s.sr) AS re, sum(s.sr * (1 - s.sr)) AS rv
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
SELECT p.school_key, sc.agency_name AS school_name, sc.parent_key AS district_key, d.agency_name AS district_name,
       CAST(p.total AS BIGINT) AS total,
       CAST(p.math_count AS BIGINT) AS math_count, p.me AS math_expected_count,
       CASE WHEN p.mv > 0 THEN (p.math_count - p.me) / sqrt(p.mv) END AS math_gap_z,
       CAST(p.reading_count AS BIGINT) AS reading_count, p.re AS reading_expected_count,
       CASE WHEN p.rv > 0 THEN (p.reading_count - p.re) / sqrt(p.rv) END AS reading_gap_z
FROM per_school p
LEFT JOIN schools sc ON sc.agency_key = p.school_key
LEFT JOIN latest d ON d.agency_key = sc.parent_key
WHERE p.school_key IS NOT NULL
ORDER BY p.school_key
