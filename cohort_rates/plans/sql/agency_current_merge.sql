-- Latest version of each agency; ties to the greatest name, null lowest.
SELECT agency_key, agency_name, agency_type, parent_key, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY agency_key
                               ORDER BY updated_at DESC, agency_name DESC NULLS LAST,
                                        agency_type DESC NULLS LAST, parent_key DESC NULLS LAST) AS pos
  FROM agencies
) WHERE pos = 1
