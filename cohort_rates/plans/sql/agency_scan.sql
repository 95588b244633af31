-- Key and name of every agency row.
SELECT agency_key, agency_name FROM agencies
