-- The values without a clean value, weighed by the interactions and clients that hold them.
WITH maps AS (
    SELECT * FROM listed_value_maps
    UNION ALL SELECT 'gender', raw, clean FROM clean_gender
)
SELECT field, raw, count(*) AS interactions, count(DISTINCT client_reference) AS clients
FROM category_cells
JOIN maps USING (field, raw)
WHERE clean IS NULL
GROUP BY ALL
