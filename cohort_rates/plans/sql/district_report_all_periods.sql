-- The district report of every non-null period, school_year first.
WITH cohort AS (
  SELECT *,
         CASE WHEN math_level IN (3, 4) THEN 1 ELSE 0 END AS math_pass,
         CASE WHEN reading_level IN (3, 4) THEN 1 ELSE 0 END AS reading_pass
  FROM outcomes
  WHERE school_year IS NOT NULL AND (status_code IS NULL OR status_code <> 'DSK')
),
strata AS (
  SELECT school_year, disability_code, avg(math_pass) AS sm, avg(reading_pass) AS sr FROM cohort GROUP BY school_year, disability_code
),
totals AS (
  SELECT c.school_year, c.district_key, count(*) AS total, sum(math_pass) AS math_count, sum(reading_pass) AS reading_count,
         avg(math_pass) AS math_rate, avg(reading_pass) AS reading_rate,
         avg(s.sm) AS math_expected, avg(s.sr) AS reading_expected
  FROM cohort c JOIN strata s ON c.disability_code IS NOT DISTINCT FROM s.disability_code AND c.school_year = s.school_year
  GROUP BY c.school_year, c.district_key
),
directory AS (
  SELECT agency_key AS district_key, agency_name FROM agencies
  WHERE agency_key IN (SELECT district_key FROM facts)
),
a_part AS (
  SELECT school_year, district_key, count(*) AS a_total, sum(math_pass) AS a_math_count,
         sum(reading_pass) AS a_reading_count
  FROM cohort WHERE disability_code IN ('A') GROUP BY school_year, district_key
),
ohi_part AS (
  SELECT school_year, district_key, count(*) AS ohi_total, sum(math_pass) AS ohi_math_count,
         sum(reading_pass) AS ohi_reading_count
  FROM cohort WHERE disability_code IN ('OHI') GROUP BY school_year, district_key
),
ebd_part AS (
  SELECT school_year, district_key, count(*) AS ebd_total, sum(math_pass) AS ebd_math_count,
         sum(reading_pass) AS ebd_reading_count
  FROM cohort WHERE disability_code IN ('EBD') GROUP BY school_year, district_key
),
ld_part AS (
  SELECT school_year, district_key, count(*) AS ld_total, sum(math_pass) AS ld_math_count,
         sum(reading_pass) AS ld_reading_count
  FROM cohort WHERE disability_code IN ('LD') GROUP BY school_year, district_key
),
sl_part AS (
  SELECT school_year, district_key, count(*) AS sl_total, sum(math_pass) AS sl_math_count,
         sum(reading_pass) AS sl_reading_count
  FROM cohort WHERE disability_code IN ('SL') GROUP BY school_year, district_key
),
cd_part AS (
  SELECT school_year, district_key, count(*) AS cd_total, sum(math_pass) AS cd_math_count,
         sum(reading_pass) AS cd_reading_count
  FROM cohort WHERE disability_code IN ('CD') GROUP BY school_year, district_key
),
n_part AS (
  SELECT school_year, district_key, count(*) AS n_total, sum(math_pass) AS n_math_count,
         sum(reading_pass) AS n_reading_count
  FROM cohort WHERE disability_code IN ('N') GROUP BY school_year, district_key
),
misc_part AS (
  SELECT school_year, district_key, count(*) AS misc_total, sum(math_pass) AS misc_math_count,
         sum(reading_pass) AS misc_reading_count
  FROM cohort WHERE disability_code IN ('H', 'V', 'OI', 'Y', 'TBI') GROUP BY school_year, district_key
)
SELECT t.school_year, g.district_key, g.agency_name, CAST(t.total AS BIGINT) AS total,
       CAST(t.math_count AS BIGINT) AS math_count, CAST(t.reading_count AS BIGINT) AS reading_count,
       t.math_rate, t.reading_rate, t.math_expected, t.reading_expected,
       CAST(coalesce(a_part.a_total, 0) AS BIGINT) AS a_total,
       CAST(coalesce(a_part.a_math_count, 0) AS BIGINT) AS a_math_count,
       CAST(coalesce(a_part.a_reading_count, 0) AS BIGINT) AS a_reading_count,
       CAST(coalesce(ohi_part.ohi_total, 0) AS BIGINT) AS ohi_total,
       CAST(coalesce(ohi_part.ohi_math_count, 0) AS BIGINT) AS ohi_math_count,
       CAST(coalesce(ohi_part.ohi_reading_count, 0) AS BIGINT) AS ohi_reading_count,
       CAST(coalesce(ebd_part.ebd_total, 0) AS BIGINT) AS ebd_total,
       CAST(coalesce(ebd_part.ebd_math_count, 0) AS BIGINT) AS ebd_math_count,
       CAST(coalesce(ebd_part.ebd_reading_count, 0) AS BIGINT) AS ebd_reading_count,
       CAST(coalesce(ld_part.ld_total, 0) AS BIGINT) AS ld_total,
       CAST(coalesce(ld_part.ld_math_count, 0) AS BIGINT) AS ld_math_count,
       CAST(coalesce(ld_part.ld_reading_count, 0) AS BIGINT) AS ld_reading_count,
       CAST(coalesce(sl_part.sl_total, 0) AS BIGINT) AS sl_total,
       CAST(coalesce(sl_part.sl_math_count, 0) AS BIGINT) AS sl_math_count,
       CAST(coalesce(sl_part.sl_reading_count, 0) AS BIGINT) AS sl_reading_count,
       CAST(coalesce(cd_part.cd_total, 0) AS BIGINT) AS cd_total,
       CAST(coalesce(cd_part.cd_math_count, 0) AS BIGINT) AS cd_math_count,
       CAST(coalesce(cd_part.cd_reading_count, 0) AS BIGINT) AS cd_reading_count,
       CAST(coalesce(n_part.n_total, 0) AS BIGINT) AS n_total,
       CAST(coalesce(n_part.n_math_count, 0) AS BIGINT) AS n_math_count,
       CAST(coalesce(n_part.n_reading_count, 0) AS BIGINT) AS n_reading_count,
       CAST(coalesce(misc_part.misc_total, 0) AS BIGINT) AS misc_total,
       CAST(coalesce(misc_part.misc_math_count, 0) AS BIGINT) AS misc_math_count,
       CAST(coalesce(misc_part.misc_reading_count, 0) AS BIGINT) AS misc_reading_count,
       CASE WHEN t.math_rate = 0 THEN 0.0 ELSE greatest(0.0, (CAST(t.total AS DOUBLE) / (CAST(t.total AS DOUBLE) + 1.115e0 * 1.115e0)) * (t.math_rate + 1.115e0 * 1.115e0 / (2 * CAST(t.total AS DOUBLE)) - 1.115e0 * sqrt(t.math_rate * (1 - t.math_rate) / CAST(t.total AS DOUBLE) + 1.115e0 * 1.115e0 / (4 * CAST(t.total AS DOUBLE) * CAST(t.total AS DOUBLE))))) END AS math_lower,
       CASE WHEN t.reading_rate = 0 THEN 0.0 ELSE greatest(0.0, (CAST(t.total AS DOUBLE) / (CAST(t.total AS DOUBLE) + 1.115e0 * 1.115e0)) * (t.reading_rate + 1.115e0 * 1.115e0 / (2 * CAST(t.total AS DOUBLE)) - 1.115e0 * sqrt(t.reading_rate * (1 - t.reading_rate) / CAST(t.total AS DOUBLE) + 1.115e0 * 1.115e0 / (4 * CAST(t.total AS DOUBLE) * CAST(t.total AS DOUBLE))))) END AS reading_lower
FROM directory g
JOIN totals t ON t.district_key = g.district_key
LEFT JOIN a_part ON a_part.district_key = g.district_key AND a_part.school_year = t.school_year
LEFT JOIN ohi_part ON ohi_part.district_key = g.district_key AND ohi_part.school_year = t.school_year
LEFT JOIN ebd_part ON ebd_part.district_key = g.district_key AND ebd_part.school_year = t.school_year
LEFT JOIN ld_part ON ld_part.district_key = g.district_key AND ld_part.school_year = t.school_year
LEFT JOIN sl_part ON sl_part.district_key = g.district_key AND sl_part.school_year = t.school_year
LEFT JOIN cd_part ON cd_part.district_key = g.district_key AND cd_part.school_year = t.school_year
LEFT JOIN n_part ON n_part.district_key = g.district_key AND n_part.school_year = t.school_year
LEFT JOIN misc_part ON misc_part.district_key = g.district_key AND misc_part.school_year = t.school_year
