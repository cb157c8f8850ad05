-- The geography of each standard postcode, from the cache where it has an authority.
WITH hits AS (
    SELECT DISTINCT ON (final_postcode) *
    FROM postcode_cache
    WHERE local_authority IS NOT NULL
    ORDER BY ward DESC NULLS LAST, local_authority DESC, region DESC NULLS LAST
)
SELECT DISTINCT final_postcode,
    CASE WHEN hits.local_authority IS NOT NULL THEN 'cache'
        WHEN replies.postcode IS NOT NULL THEN 'lookup' ELSE 'unmatched' END AS source,
    coalesce(hits.local_authority, replies.local_authority, 'Invalid entry') AS local_authority,
    coalesce(if(source = 'cache', hits.region, replies.region), 'Invalid entry') AS region,
    coalesce(if(source = 'cache', hits.ward, replies.ward), 'Invalid entry') AS ward
FROM normalize_postcodes
LEFT JOIN hits USING (final_postcode)
LEFT JOIN gazetteer_from_json replies ON replies.postcode = replace(final_postcode, ' ', '')
WHERE final_postcode NOT IN ('Missing entry', 'Invalid entry')
