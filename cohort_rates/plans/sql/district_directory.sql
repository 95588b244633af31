-- Agencies whose key occurs in the facts, sorted by key.
WITH directory AS (
  SELECT agency_key AS district_key, agency_name FROM agencies
  WHERE agency_key IN (SELECT district_key FROM facts)
)
SELECT district_key, agency_name FROM directory ORDER BY district_key NULLS FIRST
