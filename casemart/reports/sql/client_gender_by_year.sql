SELECT fy, count(*) AS total_clients_served,
    count(*) FILTER (gender = 'Female (including trans woman)') AS female_clients,
    count(*) FILTER (gender = 'Male (including trans man)') AS male_clients,
    count(*) FILTER (is_new AND gender = 'Female (including trans woman)') AS new_female_clients,
    count(*) FILTER (is_new AND gender = 'Male (including trans man)') AS new_male_clients,
    female_clients / count(*) AS female_clients_pct,
    male_clients / count(*) AS male_clients_pct
FROM clients_of_each_year
GROUP BY fy
