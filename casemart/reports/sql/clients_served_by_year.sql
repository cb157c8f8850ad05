SELECT fy, count(*) AS total_clients_served, count(*) FILTER (is_new) AS new_clients_served,
    count(*) FILTER (is_new IS NOT TRUE) AS returning_clients
FROM clients_of_each_year
GROUP BY ALL
