SELECT grouping(local_authority) = 1 AS is_total, local_authority, count(*) AS clients,
    count(DISTINCT nationality) FILTER (nationality NOT IN ('Missing entry', 'Invalid entry'))
        AS distinct_nationalities,
    count(DISTINCT religion) FILTER (religion NOT IN ('Missing entry', 'Invalid entry'))
        AS distinct_religions,
    count(DISTINCT spoken_language) FILTER (spoken_language NOT IN ('Missing entry', 'Invalid entry'))
        AS distinct_spoken_languages
FROM dim_client
GROUP BY ROLLUP (local_authority)
