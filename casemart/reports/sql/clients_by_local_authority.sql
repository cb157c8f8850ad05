WITH regions AS (
    SELECT fy, region, count(*) AS in_region FROM clients_of_each_year GROUP BY ALL
)
SELECT fy, region, local_authority, count(*) AS clients_served,
    count(*) / max(in_region) AS pct_clients_by_la, count(*) / max(clients) AS pct_of_clients_served
FROM clients_of_each_year
JOIN regions USING (fy, region)
JOIN work_of_each_year USING (fy)
GROUP BY ALL
