SELECT count(*) FILTER (post_code <> '') AS postcodes_assessed,
    count(*) FILTER (NOT postcode_failed) AS postcodes_ok,
    count(*) FILTER (postcode_failed) AS postcode_errors,
    coalesce(postcode_errors / nullif(postcodes_assessed, 0), 0) AS postcode_error_pct
FROM (SELECT DISTINCT post_code, postcode_failed FROM client_signals)
