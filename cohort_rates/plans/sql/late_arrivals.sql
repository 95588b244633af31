-- Rows, late rows and undated rows per period and district.
SELECT school_year, district_key, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE loaded_at > test_date + INTERVAL ({lag_days}) DAY) AS BIGINT) AS late,
       CAST(count(*) FILTER (WHERE test_date IS NULL) AS BIGINT) AS undated
FROM outcomes GROUP BY school_year, district_key
