-- One row per staged client, with cleaned demographics and geography.
WITH clients AS (
    SELECT DISTINCT ON (client_reference) *,
        (SELECT max(created_at)::DATE FROM crm_clients WHERE client_deleted_at IS NULL) AS day
    FROM stage_interactions
), aged AS (
    SELECT *, year(day) - year(date_of_birth)
        - (strftime(day, '%m%d') < strftime(date_of_birth, '%m%d'))::INT AS age
    FROM clients
), cleaned AS (
    SELECT client_reference, map_from_entries(list((field, clean))) AS clean
    FROM clients UNPIVOT INCLUDE NULLS (typed FOR field IN (
        nationality, ethnic_origin, spoken_language, employment_status, housing_status,
        housing_provider, client_immigration_status
    ))
    JOIN listed_value_maps USING (field)
    WHERE typed IS NOT DISTINCT FROM raw
    GROUP BY ALL
)
SELECT client_reference, household_reference, client_added_date,
    coalesce(client_added_by, 'Unknown') AS client_added_by, date_of_birth,
    CASE WHEN age >= 65 THEN '65+' WHEN age >= 50 THEN '50-64' WHEN age >= 25 THEN '25-49'
        WHEN age >= 18 THEN '18-24' WHEN age >= 0 THEN '0-17' ELSE 'Unknown' END AS age_band,
    genders.clean AS gender,
    cleaned.clean['nationality'] AS nationality,
    cleaned.clean['ethnic_origin'] AS ethnic_origin,
    cleaned.clean['spoken_language'] AS spoken_language,
    cleaned.clean['employment_status'] AS employment_status,
    cleaned.clean['housing_status'] AS housing_status,
    cleaned.clean['housing_provider'] AS housing_provider,
    cleaned.clean['client_immigration_status'] AS client_immigration_status,
    regexp_replace(
        coalesce(COLUMNS('english_prof|marital_status|sexual_orientation|religion|disability'), ''),
        '^\pZ*$', 'Missing entry'
    ),
    post_code, postcode, local_authority, region, ward
FROM aged
JOIN cleaned USING (client_reference)
JOIN clean_gender genders ON genders.raw IS NOT DISTINCT FROM aged.gender
JOIN build_locations ON original_post_code IS NOT DISTINCT FROM post_code
