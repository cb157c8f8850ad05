WITH cohorts AS (
    SELECT client_reference, year(client_added_date - INTERVAL 3 MONTH)::INT AS cohort_fy,
        count(*) OVER (PARTITION BY cohort_fy) AS cohort_size
    FROM dim_client
    WHERE client_added_date IS NOT NULL
)
SELECT cohort_fy, fy - cohort_fy AS years_since, cohort_size, count(*) AS clients_served,
    count(*) / cohort_size AS retention
FROM clients_of_each_year
JOIN cohorts USING (client_reference)
GROUP BY cohort_fy, fy, cohort_size
