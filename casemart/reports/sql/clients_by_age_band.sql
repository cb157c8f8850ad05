WITH aged AS (
    SELECT fy, fy - year(date_of_birth - INTERVAL 3 MONTH) AS age FROM clients_of_each_year
)
SELECT fy,
    CASE WHEN age >= 65 THEN '65+' WHEN age >= 50 THEN '50-64' WHEN age >= 25 THEN '25-49'
        WHEN age >= 18 THEN '18-24' WHEN age >= 0 THEN '0-17' ELSE 'Unknown' END AS age_band,
    count(*) AS clients_served, count(*) / max(clients) AS pct_of_clients_served
FROM aged
JOIN work_of_each_year USING (fy)
GROUP BY ALL
