-- Each active variant rule, judged against the earlier rules, the labels and what was typed.
WITH variants AS (
    SELECT entry_id, list_name, entry, target,
        row_number() OVER same_entry > 1 AS is_later,
        first(target) OVER same_entry AS winning_target
    FROM lookup_values
    WHERE is_active AND kind = 'variant'
    WINDOW same_entry AS (PARTITION BY list_name, entry ORDER BY entry_id)
), typed AS (
    SELECT field AS list_name, lower(regexp_replace(raw, '^\pZ+|\pZ+$', '', 'g')) AS entry,
        count(DISTINCT raw) AS typed_forms
    FROM category_cells
    GROUP BY ALL
)
SELECT entry_id, list_name, entry, target,
    CASE
        WHEN is_later THEN if(target IS DISTINCT FROM winning_target, 'overruled', 'repeated')
        WHEN (target IN ('Missing entry', 'Invalid entry')) IS NOT TRUE AND NOT EXISTS (
            SELECT 1 FROM lookup_values
            WHERE is_active AND kind = 'label'
                AND list_name = variants.list_name AND entry = variants.target
        ) THEN 'dangling'
        ELSE if(typed_forms IS NULL, 'unused', 'in_use')
    END AS status,
    coalesce(typed_forms, 0) AS spellings
FROM variants
LEFT JOIN typed USING (list_name, entry)
