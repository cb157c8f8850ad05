-- The clean value of each distinct staged gender.
WITH typed AS (
    SELECT DISTINCT gender AS raw,
        lower(regexp_replace(coalesce(gender, ''), '^\pZ+|\pZ+$', '', 'g')) AS entered,
        regexp_replace(translate(entered, '.,;:''`-_()/\', ''), '^\pZ+|\pZ+$', '', 'g') AS bare
    FROM stage_interactions
), rules AS (
    SELECT DISTINCT ON (kind, entry) kind, entry, target
    FROM lookup_values
    WHERE is_active AND list_name = 'gender'
    ORDER BY entry_id
)
SELECT raw,
    CASE
        WHEN entered = '' THEN 'Missing entry'
        WHEN entered LIKE '%prefer not%' THEN 'Prefer not to say'
        WHEN variants.entry IS NOT NULL THEN variants.target
        WHEN regexp_full_match(entered, '[+-]?(\d+\.?\d*|\.\d+)') OR regexp_matches(
            entered, 'flat|room|road|waterloo|street| st | ave|hotel|homeless|@|^st | st$'
        ) THEN 'Invalid entry'
        WHEN spellings.entry IS NOT NULL THEN spellings.target
        WHEN bare LIKE '%trans%' THEN CASE
            WHEN regexp_matches(bare, 'she|male to female|mtf|trans ?woman')
                THEN 'Female (including trans woman)'
            WHEN regexp_matches(bare, 'he|female to male|ftm|trans ?man')
                THEN 'Male (including trans man)'
            ELSE 'Other (not listed)'
        END
        WHEN bare LIKE '%nonbinary%' THEN 'Non-binary'
        WHEN bare LIKE '%nephew%' THEN 'Male (including trans man)'
        WHEN bare LIKE '%female%' THEN 'Female (including trans woman)'
        WHEN bare LIKE 'male%' THEN 'Male (including trans man)'
    END AS clean
FROM typed
LEFT JOIN rules variants ON variants.kind = 'variant' AND variants.entry = entered
LEFT JOIN rules spellings ON spellings.kind = 'spelling' AND spellings.entry = bare
