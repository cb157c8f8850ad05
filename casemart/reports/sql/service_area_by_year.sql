WITH units AS (
    SELECT fy, region IS NOT DISTINCT FROM 'West Midlands' AS inside, client_reference AS clients,
        enquiry_reference AS enquiries, (row_number() OVER ())::VARCHAR AS actions
    FROM dated_facts
    JOIN dim_client USING (client_reference)
)
SELECT fy, unit, count(DISTINCT id) AS total, count(DISTINCT id) FILTER (inside) AS in_area,
    count(DISTINCT id) FILTER (NOT inside) AS out_of_area,
    in_area / total AS pct_in_area, out_of_area / total AS pct_out_of_area
FROM units UNPIVOT (id FOR unit IN (clients, enquiries, actions))
GROUP BY fy, unit
