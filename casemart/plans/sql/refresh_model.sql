-- The rows and distinct keys of the five tables.
SELECT 'fact_actions' AS table_name, count(*) AS row_count,
    count(DISTINCT (enquiry_reference, client_reference)) AS key_count
FROM fact_actions
UNION ALL SELECT 'dim_client', count(*), count(DISTINCT client_reference) FROM dim_client
UNION ALL SELECT 'dim_enquiry', count(*), count(DISTINCT enquiry_reference) FROM dim_enquiry
UNION ALL SELECT 'dim_staff', count(*), count(DISTINCT name) FROM dim_staff
UNION ALL SELECT 'dim_date', count(*), count(DISTINCT date) FROM dim_date
