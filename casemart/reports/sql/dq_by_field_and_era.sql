WITH cells AS (
    SELECT unnest(list_append(cells, {field: 'postcode', value: postcode}), recursive := true),
        CASE WHEN client_added_date > DATE '2024-06-30' THEN 'dropdown'
            WHEN year(client_added_date) >= 2019 THEN 'free_text'
            WHEN client_added_date IS NULL THEN 'unknown' ELSE 'migrated' END AS era
    FROM client_signals
)
SELECT field, era, count(*) FILTER (value NOT IN ('Missing entry', 'Invalid entry')) AS clean,
    count(*) FILTER (value = 'Missing entry') AS missing,
    count(*) FILTER (value = 'Invalid entry') AS invalid,
    count(*) FILTER (value IS NULL) AS unmapped
FROM cells
GROUP BY ALL
