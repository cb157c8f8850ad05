-- The clean value of each distinct cell, for the categories that go by their list alone.
WITH typed AS (
    SELECT DISTINCT field, raw,
        lower(regexp_replace(coalesce(raw, ''), '^\pZ+|\pZ+$', '', 'g')) AS match_key
    FROM category_cells
    WHERE field <> 'gender' AND (raw IS NOT NULL OR field NOT LIKE '%agency')
)
SELECT field, raw,
    CASE
        WHEN field = 'action_type' AND match_key = '' THEN 'Missing entry'
        WHEN raw IN (
            SELECT entry FROM lookup_values WHERE is_active AND list_name = field AND kind = 'label'
        ) THEN raw
        WHEN match_key = '' OR field = 'employment_status' AND match_key = 'none'
            THEN 'Missing entry'
        ELSE (
            SELECT target FROM lookup_values
            WHERE is_active AND list_name = field AND kind = 'variant' AND entry = match_key
            ORDER BY entry_id
            LIMIT 1
        )
    END AS clean
FROM typed
