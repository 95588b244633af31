-- Rows per period and raw code, with the code's report category.
SELECT school_year, disability_code, CASE WHEN disability_code IN ('A', 'OHI', 'EBD', 'LD', 'SL', 'CD', 'N') THEN disability_code
            WHEN disability_code IN ('H', 'V', 'OI', 'Y', 'TBI') THEN 'MISC' END AS category, CAST(count(*) AS BIGINT) AS rows
FROM outcomes GROUP BY school_year, disability_code
