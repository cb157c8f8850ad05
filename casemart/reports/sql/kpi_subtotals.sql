WITH facts AS (
    SELECT year(action_date - INTERVAL 3 MONTH)::INT AS fy, region, enquiry_type,
        clients.client_reference, enquiry_reference, action_time
    FROM fact_actions
    JOIN dim_client clients USING (client_reference)
    JOIN dim_enquiry USING (enquiry_reference)
)
SELECT grouping(fy, region, enquiry_type)::INT AS level, fy, region, enquiry_type,
    count(*) AS total_actions, count(DISTINCT client_reference) AS total_clients_served,
    count(DISTINCT enquiry_reference) AS total_enquiries,
    coalesce(sum(action_time), 0) / 60 AS total_action_hours
FROM facts
GROUP BY CUBE (fy, region, enquiry_type)
HAVING total_actions > 0
