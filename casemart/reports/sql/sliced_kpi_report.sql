WITH facts AS (
    SELECT fy, region, enquiry_type, clients.client_reference,
        gender = 'Female (including trans woman)' AS selected
    FROM dated_facts
    JOIN dim_client clients USING (client_reference)
    JOIN dim_enquiry USING (enquiry_reference)
), page AS (
    SELECT region, enquiry_type, count(*) FILTER (fy = 2024) AS total_actions,
        count(DISTINCT client_reference) FILTER (fy = 2024) AS total_clients_served,
        count(DISTINCT client_reference) FILTER (fy = 2023) AS clients_last_year
    FROM facts
    WHERE selected
    GROUP BY ALL
    HAVING total_actions > 0
)
SELECT *,
    total_clients_served / (
        SELECT count(DISTINCT client_reference) FROM facts
        WHERE fy = 2024 AND enquiry_type IS NOT DISTINCT FROM page.enquiry_type
    ) AS pct_of_clients_served,
    (
        SELECT count(*) FROM dated_enquiries
        WHERE opened_fy = 2024 AND enquiry_type IS NOT DISTINCT FROM page.enquiry_type
    ) AS new_enquiries,
    (
        SELECT count(*) FROM dim_enquiry
        WHERE enquiry_closed_date IS NULL AND enquiry_type IS NOT DISTINCT FROM page.enquiry_type
    ) AS open_enquiries,
    (
        SELECT count(*) FROM dim_client
        WHERE gender = 'Female (including trans woman)' AND region IS NOT DISTINCT FROM page.region
    ) AS total_records_assessed,
    (SELECT count(*) FROM dim_staff) AS total_staff
FROM page
