-- Later versions of agencies with several, with the name before.
SELECT agency_key, updated_at, agency_name, previous_name FROM (
  SELECT agency_key, updated_at, agency_name,
         lag(agency_name) OVER w AS previous_name, row_number() OVER w AS pos
  FROM agencies
  WINDOW w AS (PARTITION BY agency_key ORDER BY updated_at, agency_name NULLS FIRST)
) WHERE pos > 1
