-- Every unmapped value against every rule of its list. DuckDB counts edits in bytes, so each
-- character is first swapped for a one-byte stand-in: its place in the rule's text, or 0.
WITH pairs AS (
    SELECT field, raw, entry_id, if(kind = 'label', entry, target) AS suggestion,
        lower(regexp_replace(raw, '^\pZ+|\pZ+$', '', 'g')) AS typed, lower(entry) AS spelling
    FROM unmapped_variants
    JOIN lookup_values ON is_active AND list_name = field
), measured AS (
    SELECT *,
        list_transform([typed, spelling], lambda text: array_to_string(
            list_transform(split(text, ''), lambda c: chr(1 + instr(spelling, c)::INT)), ''
        )) AS narrow,
        levenshtein(narrow[1], narrow[2])::INT AS distance
    FROM pairs
    WHERE abs(length(typed) - length(spelling)) <= 2
), nearest AS (
    SELECT DISTINCT ON (field, raw) field, raw, suggestion, distance
    FROM measured
    WHERE distance <= 2 AND 2 * distance < length(typed)
    ORDER BY distance, entry_id
)
SELECT field, raw, suggestion, distance FROM unmapped_variants LEFT JOIN nearest USING (field, raw)
