-- Directory rows with their district's totals, counts, rates and expected rates.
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
totals AS (
  SELECT c.district_key, count(*) AS total, sum(math_pass) AS math_count, sum(reading_pass) AS reading_count,
         avg(math_pass) AS math_rate, avg(reading_pass) AS reading_rate,
         avg(s.sm) AS math_expected, avg(s.sr) AS reading_expected
  FROM cohort c JOIN strata s ON c.disability_code IS NOT DISTINCT FROM s.disability_code
  GROUP BY c.district_key
),
directory AS (
  SELECT agency_key AS district_key, agency_name FROM agencies
  WHERE agency_key IN (SELECT district_key FROM facts)
),
a_part AS (
  SELECT district_key, count(*) AS a_total, sum(math_pass) AS a_math_count,
         sum(reading_pass) AS a_reading_count
  FROM cohort WHERE disability_code IN ('A') GROUP BY district_key
),
ohi_part AS (
  SELECT district_key, count(*) AS ohi_total, sum(math_pass) AS ohi_math_count,
         sum(reading_pass) AS ohi_reading_count
  FROM cohort WHERE disability_code IN ('OHI') GROUP BY district_key
),
ebd_part AS (
  SELECT district_key, count(*) AS ebd_total, sum(math_pass) AS ebd_math_count,
         sum(reading_pass) AS ebd_reading_count
  FROM cohort WHERE disability_code IN ('EBD') GROUP BY district_key
),
ld_part AS (
  SELECT district_key, count(*) AS ld_total, sum(math_pass) AS ld_math_count,
         sum(reading_pass) AS ld_reading_count
  FROM cohort WHERE disability_code IN ('LD') GROUP BY district_key
),
sl_part AS (
  SELECT district_key, count(*) AS sl_total, sum(math_pass) AS sl_math_count,
         sum(reading_pass) AS sl_reading_count
  FROM cohort WHERE disability_code IN ('SL') GROUP BY district_key
),
cd_part AS (
  SELECT district_key, count(*) AS cd_total, sum(math_pass) AS cd_math_count,
         sum(reading_pass) AS cd_reading_count
  FROM cohort WHERE disability_code IN ('CD') GROUP BY district_key
),
n_part AS (
  SELECT district_key, count(*) AS n_total, sum(math_pass) AS n_math_count,
         sum(reading_pass) AS n_reading_count
  FROM cohort WHERE disability_code IN ('N') GROUP BY district_key
),
misc_part AS (
  SELECT district_key, count(*) AS misc_total, sum(math_pass) AS misc_math_count,
         sum(reading_pass) AS misc_reading_count
  FROM cohort WHERE disability_code IN ('H', 'V', 'OI', 'Y', 'TBI') GROUP BY district_key
)
SELECT g.district_key, g.agency_name, CAST(t.total AS BIGINT) AS total,
       CAST(t.math_count AS BIGINT) AS math_count, CAST(t.reading_count AS BIGINT) AS reading_count,
       t.math_rate, t.reading_rate, t.math_expected, t.reading_expected
FROM directory g
JOIN totals t ON t.district_key = g.district_key
