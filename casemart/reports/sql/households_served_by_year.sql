WITH members AS (
    SELECT fy, household_reference,
        count(household_reference) OVER (PARTITION BY fy, household_reference) AS size
    FROM clients_of_each_year
)
SELECT fy, count(DISTINCT household_reference) AS households_served,
    count(DISTINCT household_reference) FILTER (size > 1) AS multi_client_households,
    max(size) AS largest_household,
    count(*) FILTER (household_reference IS NULL) AS clients_without_household
FROM members
GROUP BY ALL
