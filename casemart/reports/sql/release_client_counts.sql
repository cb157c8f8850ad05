-- Each pass sizes the groups of the clients still waiting, and hands those in small ones on with a value fewer.
WITH RECURSIVE aged AS (
    SELECT *, fy - year(date_of_birth - INTERVAL 3 MONTH) AS age FROM clients_of_each_year
), described AS (
    SELECT fy, [
        gender,
        CASE WHEN age >= 65 THEN '65+' WHEN age >= 50 THEN '50-64' WHEN age >= 25 THEN '25-49'
            WHEN age >= 18 THEN '18-24' WHEN age >= 0 THEN '0-17' ELSE 'Unknown' END,
        region, local_authority, ward
    ] AS told
    FROM aged
), waiting AS (
    SELECT fy, told, count(*) OVER (PARTITION BY fy, told) AS alike FROM described
    UNION ALL
    SELECT fy, array_pop_back(told), count(*) OVER (PARTITION BY fy, array_pop_back(told))
    FROM waiting
    WHERE alike < 5 AND len(told) > 0
)
SELECT DISTINCT fy, (5 - len(told))::INT AS level, told[1] AS gender, told[2] AS age_band, told[3] AS region,
    told[4] AS local_authority, told[5] AS ward, alike AS clients_served
FROM waiting
WHERE alike >= 5
