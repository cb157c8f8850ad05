-- One row per client and financial year in which they were served.
SELECT *, year(client_added_date - INTERVAL 3 MONTH) = fy AS is_new
FROM (SELECT DISTINCT fy, client_reference FROM dated_facts)
JOIN dim_client USING (client_reference)
