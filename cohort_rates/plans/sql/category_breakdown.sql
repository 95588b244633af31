-- Wide zero-filled category cross-tab per district: one aggregate per category, left-joined.
WITH cohort AS (
  SELECT *,
         CASE WHEN math_level IN (3, 4) THEN 1 ELSE 0 END AS math_pass,
         CASE WHEN reading_level IN (3, 4) THEN 1 ELSE 0 END AS reading_pass
  FROM outcomes
  WHERE school_year = '{period}' AND (status_code IS NULL OR status_code <> 'DSK')
),
groups AS (SELECT DISTINCT district_key FROM cohort),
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
SELECT g.district_key,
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
       CAST(coalesce(misc_part.misc_reading_count, 0) AS BIGINT) AS misc_reading_count
FROM groups g
LEFT JOIN a_part ON a_part.district_key IS NOT DISTINCT FROM g.district_key
LEFT JOIN ohi_part ON ohi_part.district_key IS NOT DISTINCT FROM g.district_key
LEFT JOIN ebd_part ON ebd_part.district_key IS NOT DISTINCT FROM g.district_key
LEFT JOIN ld_part ON ld_part.district_key IS NOT DISTINCT FROM g.district_key
LEFT JOIN sl_part ON sl_part.district_key IS NOT DISTINCT FROM g.district_key
LEFT JOIN cd_part ON cd_part.district_key IS NOT DISTINCT FROM g.district_key
LEFT JOIN n_part ON n_part.district_key IS NOT DISTINCT FROM g.district_key
LEFT JOIN misc_part ON misc_part.district_key IS NOT DISTINCT FROM g.district_key
