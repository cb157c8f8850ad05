-- Each distinct staged postcode in standard form, with the method that recognised it.
WITH typed AS (
    SELECT DISTINCT post_code AS original_post_code,
        upper(regexp_replace(coalesce(post_code, ''), '^\pZ+|\pZ+$', '', 'g')) AS entry,
        regexp_replace(entry, '(?s)[(/-].*|[^A-Z0-9]', '', 'g') AS code,
        translate(code, 'OIL', '011') AS repaired,
        regexp_replace(entry, '[^A-Z0-9]', '', 'g') AS uncut
    FROM stage_interactions
), corrections AS (
    SELECT DISTINCT ON (entry) entry, entry_id, target
    FROM lookup_values
    WHERE is_active AND list_name = 'postcode' AND kind = 'correction'
    ORDER BY entry_id
), judged AS (
    SELECT *,
        CASE
            WHEN entry = '' THEN 'missing'
            WHEN regexp_matches(code, '.(\d[A-Z][A-Z]|\d\d[A-Z]|\d[A-Z]\d)$') THEN 'format'
            WHEN regexp_matches(repaired, '.(\d[A-Z][A-Z]|\d\d[A-Z]|\d[A-Z]\d)$') THEN 'typo'
            WHEN entry_id IS NOT NULL THEN 'correction'
            WHEN length(uncut) > 4 AND regexp_matches(uncut, '\d.+LL$') THEN 'll'
            ELSE 'invalid'
        END AS method
    FROM typed
    LEFT JOIN corrections USING (entry)
)
SELECT original_post_code,
    CASE method
        WHEN 'missing' THEN 'Missing entry'
        WHEN 'format' THEN regexp_replace(code, '(...)$', ' \1')
        WHEN 'typo' THEN regexp_replace(repaired, '(...)$', ' \1')
        WHEN 'correction' THEN target
        WHEN 'll' THEN regexp_replace(uncut, '(...)$', ' \1')
        ELSE 'Invalid entry'
    END AS final_postcode,
    method
FROM judged
