-- One line per period over all districts.
WITH cohort AS (
  SELECT *,
         CASE WHEN math_level IN (3, 4) THEN 1 ELSE 0 END AS math_pass,
         CASE WHEN reading_level IN (3, 4) THEN 1 ELSE 0 END AS reading_pass
  FROM outcomes
  WHERE school_year IS NOT NULL AND (status_code IS NULL OR status_code <> 'DSK')
),
t AS (SELECT school_year, CAST(count(*) AS DOUBLE) AS n, sum(math_pass) AS mc, sum(reading_pass) AS rc,
             avg(math_pass) AS mr, avg(reading_pass) AS rr FROM cohort GROUP BY school_year)
SELECT school_year, CAST(n AS BIGINT) AS total, CAST(mc AS BIGINT) AS math_count, CAST(rc AS BIGINT) AS reading_count,
       mr AS math_rate, rr AS reading_rate,
       CASE WHEN n = 0 THEN NULL WHEN mr = 0 THEN 0.0 ELSE greatest(0.0, (n / (n + 1.115e0 * 1.115e0)) * (mr + 1.115e0 * 1.115e0 / (2 * n) - 1.115e0 * sqrt(mr * (1 - mr) / n + 1.115e0 * 1.115e0 / (4 * n * n)))) END AS math_lower,
       CASE WHEN n = 0 THEN NULL WHEN rr = 0 THEN 0.0 ELSE greatest(0.0, (n / (n + 1.115e0 * 1.115e0)) * (rr + 1.115e0 * 1.115e0 / (2 * n) - 1.115e0 * sqrt(rr * (1 - rr) / n + 1.115e0 * 1.115e0 / (4 * n * n)))) END AS reading_lower
FROM t
