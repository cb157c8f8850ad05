-- A postcode that the sheet lacks is looked up in the first run to see a usable reply, and cached after.
WITH parsed AS (
    SELECT *, if(json_valid(body), body, NULL)::JSON -> 'result' AS result,
        regexp_replace(postcode[:-4], '[^A-Z]', '', 'g') AS letters,
        1 + (fetched_at >= '2025-01-01')::INT + (fetched_at >= '2025-07-01')::INT
            + (fetched_at >= '2026-01-01')::INT AS first_run
    FROM postcode_responses
), first_found AS (
    SELECT DISTINCT ON (postcode) postcode, first_run,
        result ->> 'admin_district' AS local_authority,
        result ->> 'admin_ward' AS ward,
        coalesce(result ->> 'region', CASE
            WHEN regexp_matches(letters, '^(AB|DD|DG|EH|FK|G|HS|IV|KA|KW|KY|ML|PA|PH|TD|ZE)')
                THEN 'Scotland'
            WHEN regexp_matches(letters, '^(CF|CH|LD|LL|NP|SA|SY)') THEN 'Wales'
        END) AS region
    FROM parsed
    WHERE local_authority IS NOT NULL
    ORDER BY first_run, fetched_at DESC, body DESC
), runs AS (
    SELECT *, unnest([1, 2, 3, 4]) AS run, source = 'cache' AS on_sheet FROM locations_cache_first
)
SELECT run, final_postcode,
    CASE WHEN on_sheet OR first_run < run THEN 'cache'
        WHEN first_run = run THEN 'lookup' ELSE 'unmatched' END AS source,
    coalesce(if(on_sheet, runs.local_authority, found.local_authority), 'Invalid entry') AS local_authority,
    coalesce(if(on_sheet, runs.region, found.region), 'Invalid entry') AS region,
    coalesce(if(on_sheet, runs.ward, found.ward), 'Invalid entry') AS ward
FROM runs
LEFT JOIN first_found found ON postcode = replace(final_postcode, ' ', '') AND first_run <= run
