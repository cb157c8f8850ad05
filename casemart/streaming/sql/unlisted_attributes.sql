-- The running review queue once every client attribute has arrived.
WITH typed AS (
    SELECT attr_client_id, lower(rtrim(attr_field, ' ')) AS name,
        if(name = 'immigration status', 'client_', '') || replace(name, ' ', '_') AS field,
        regexp_replace(attr_value, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$|\p{Cc}', '', 'g') AS raw,
        lower(regexp_replace(raw, '^\pZ+|\pZ+$', '', 'g')) AS match_key
    FROM client_attributes
    WHERE attr_deleted_at IS NULL
)
SELECT field, raw, count(*) AS entries, count(DISTINCT attr_client_id) AS clients
FROM typed
WHERE name IN ('nationality', 'ethnic origin', 'spoken language', 'employment status',
        'housing status', 'housing provider', 'immigration status')
    AND match_key <> ''
    AND NOT (field = 'employment_status' AND match_key = 'none')
    AND NOT EXISTS (
        SELECT 1 FROM lookup_values WHERE is_active AND list_name = field AND kind = 'label' AND entry = raw
    )
    AND (
        SELECT first(target ORDER BY entry_id) FROM lookup_values
        WHERE is_active AND list_name = field AND kind = 'variant' AND entry = match_key
    ) IS NULL
GROUP BY ALL
