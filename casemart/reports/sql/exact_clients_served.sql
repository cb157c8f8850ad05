SELECT grouping(fy, quarter, staff_site)::INT AS level, fy, quarter, staff_site,
    count(DISTINCT client_reference) AS total_clients_served, count(*) AS total_actions
FROM fact_actions
JOIN dim_date ON date = action_date
GROUP BY CUBE (fy, quarter, staff_site)
HAVING total_actions > 0
