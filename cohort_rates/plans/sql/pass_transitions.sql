-- Students with cohort rows in a well-formed period and in the period one year later,
-- by pass status in each (a student passes in a period if any cohort row of it passes).
WITH kept AS (
  SELECT student_key, school_year, CAST(substr(school_year, 1, 4) AS INTEGER) AS yr,
         CASE WHEN math_level IN (3, 4) THEN 1 ELSE 0 END AS math_pass,
         CASE WHEN reading_level IN (3, 4) THEN 1 ELSE 0 END AS reading_pass
  FROM outcomes
  WHERE regexp_full_match(school_year, '[0-9]{{4}}-[0-9]{{2}}')
    AND (CAST(substr(school_year, 1, 4) AS INTEGER) + 1) % 100 = CAST(substr(school_year, 6, 2) AS INTEGER)
    AND (status_code IS NULL OR status_code <> 'DSK')
),
per AS (
  SELECT student_key, school_year, yr, max(math_pass) AS m, max(reading_pass) AS r
  FROM kept GROUP BY student_key, school_year, yr
),
pairs AS (
  SELECT a.school_year AS from_period, b.school_year AS to_period, a.m AS m0, b.m AS m1, a.r AS r0, b.r AS r1
  FROM per a JOIN per b ON a.student_key = b.student_key AND b.yr = a.yr + 1
),
long AS (
  SELECT from_period, to_period, 'math' AS measure, m0 AS before, m1 AS after FROM pairs
  UNION ALL
  SELECT from_period, to_period, 'reading' AS measure, r0 AS before, r1 AS after FROM pairs
),
counted AS (
  SELECT from_period, to_period, measure, count(*) AS students,
         count(*) FILTER (WHERE before = 0 AND after = 0) AS fail_fail,
         count(*) FILTER (WHERE before = 0 AND after = 1) AS fail_pass,
         count(*) FILTER (WHERE before = 1 AND after = 0) AS pass_fail,
         count(*) FILTER (WHERE before = 1 AND after = 1) AS pass_pass
  FROM long GROUP BY from_period, to_period, measure
)
SELECT from_period, to_period, measure, students, fail_fail, fail_pass, pass_fail, pass_pass,
       CASE WHEN pass_fail + pass_pass > 0 THEN CAST(pass_pass AS DOUBLE) / (pass_fail + pass_pass) END AS keep_rate,
       CASE WHEN fail_fail + fail_pass > 0 THEN CAST(fail_pass AS DOUBLE) / (fail_fail + fail_pass) END AS rise_rate
FROM counted ORDER BY from_period, measure
