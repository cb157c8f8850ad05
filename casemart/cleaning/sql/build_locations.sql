-- The geography of each distinct staged postcode. A cached ward wins.
WITH looked_up AS (
    SELECT *, if(final_postcode = 'Missing entry', 'Missing entry', 'Invalid entry') AS signal
    FROM normalize_postcodes
    LEFT JOIN gazetteer_from_json
        ON postcode = replace(final_postcode, ' ', '')
        AND final_postcode NOT IN ('Missing entry', 'Invalid entry')
)
SELECT original_post_code,
    if(postcode IS NULL, signal, final_postcode) AS postcode,
    coalesce(local_authority, signal) AS local_authority,
    coalesce(region, signal) AS region,
    coalesce(
        (SELECT max(ward) FROM postcode_cache WHERE final_postcode = looked_up.final_postcode),
        ward, signal
    ) AS ward
FROM looked_up
