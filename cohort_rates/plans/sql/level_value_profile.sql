-- Rows per period, measure and level value.
SELECT school_year, 'math' AS measure, math_level AS level, CAST(count(*) AS BIGINT) AS rows,
       coalesce(math_level IN (3, 4), false) AS passes
FROM outcomes GROUP BY school_year, math_level
UNION ALL
SELECT school_year, 'reading' AS measure, reading_level AS level, CAST(count(*) AS BIGINT) AS rows,
       coalesce(reading_level IN (3, 4), false) AS passes
FROM outcomes GROUP BY school_year, reading_level
