WITH cells AS (
    SELECT fy, unnest(cells, recursive := true)
    FROM clients_of_each_year
    JOIN client_signals USING (client_reference)
)
SELECT fy, field, value, count(*) AS clients_served, count(*) / max(clients) AS pct_of_clients_served
FROM cells
JOIN work_of_each_year USING (fy)
GROUP BY ALL
