-- The cache as it is, and a row for every validated postcode that it lacks.
SELECT final_postcode, local_authority, region, ward, false AS added FROM postcode_cache
UNION ALL
SELECT DISTINCT postcode, local_authority, nullif(region, 'Invalid entry'),
    nullif(ward, 'Invalid entry'), true
FROM build_locations
ANTI JOIN postcode_cache ON final_postcode = postcode
WHERE postcode NOT IN ('Missing entry', 'Invalid entry')
