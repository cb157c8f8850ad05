WITH visits AS (
    SELECT DISTINCT client_reference, month_start AS visit, fy AS visit_fy FROM dated_facts
)
SELECT date AS month_start,
    count(DISTINCT client_reference) FILTER (visit = date) AS clients_in_month,
    count(DISTINCT client_reference) FILTER (visit_fy = fy) AS clients_year_to_date,
    count(DISTINCT client_reference) AS clients_last_12_months
FROM dim_date
LEFT JOIN visits ON visit BETWEEN date - INTERVAL 11 MONTH AND date
WHERE day(date) = 1
GROUP BY ALL
