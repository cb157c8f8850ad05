-- Both repairs of every mistyped postcode, and whether the gazetteer knows them.
WITH typos AS (
    SELECT original_post_code, final_postcode AS whole_postcode,
        regexp_replace(upper(original_post_code), '(?s)[(/-].*|[^A-Z0-9]', '', 'g') AS code,
        code[:-4] || ' ' || translate(code[-3], 'OIL', '011') || code[-2:] AS inward_postcode
    FROM normalize_postcodes
    WHERE method = 'typo'
)
SELECT original_post_code, whole_postcode, inward_postcode,
    replace(whole_postcode, ' ', '') IN (SELECT postcode FROM gazetteer_from_json) AS whole_found,
    replace(inward_postcode, ' ', '') IN (SELECT postcode FROM gazetteer_from_json) AS inward_found
FROM typos
