-- The geography in each postcode's newest usable reply.
WITH parsed AS (
    SELECT *, if(json_valid(body), body, NULL)::JSON -> 'result' AS result,
        regexp_replace(postcode[:-4], '[^A-Z]', '', 'g') AS letters
    FROM postcode_responses
)
SELECT DISTINCT ON (postcode) postcode,
    result ->> 'admin_district' AS local_authority,
    result ->> 'admin_ward' AS ward,
    coalesce(result ->> 'region', CASE
        WHEN regexp_matches(letters, '^(AB|DD|DG|EH|FK|G|HS|IV|KA|KW|KY|ML|PA|PH|TD|ZE)')
            THEN 'Scotland'
        WHEN regexp_matches(letters, '^(CF|CH|LD|LL|NP|SA|SY)') THEN 'Wales'
    END) AS region
FROM parsed
WHERE local_authority IS NOT NULL
ORDER BY fetched_at DESC, body DESC
