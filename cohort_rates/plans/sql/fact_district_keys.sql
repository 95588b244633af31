-- Distinct non-null district keys of the facts.
SELECT DISTINCT district_key FROM facts WHERE district_key IS NOT NULL
