-- Stored period labels with row and cohort counts and well-formedness.
SELECT school_year, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE status_code IS NULL OR status_code <> 'DSK') AS BIGINT) AS cohort_rows,
       CASE WHEN school_year IS NULL THEN NULL
            ELSE coalesce(regexp_full_match(school_year, '[0-9]{{4}}-[0-9]{{2}}')
                 AND (CAST(substr(school_year, 1, 4) AS INTEGER) + 1) % 100 = CAST(substr(school_year, 6, 2) AS INTEGER), false)
       END AS well_formed
FROM outcomes GROUP BY school_year
