WITH members AS (
    SELECT dim_client.*, coalesce(group_id::VARCHAR, client_reference) AS person,
        row_number() OVER (ORDER BY client_added_date DESC NULLS LAST, client_reference::BIGINT DESC) AS place
    FROM dim_client
    LEFT JOIN duplicate_client_groups ON client_reference = client_id::VARCHAR
), answers AS (
    SELECT person, field,
        first(value ORDER BY coalesce(value IN ('Missing entry', 'Invalid entry'), true), place) AS value
    FROM members UNPIVOT INCLUDE NULLS (value FOR field IN (
        gender, nationality, ethnic_origin, spoken_language, english_proficiency, employment_status, housing_status,
        housing_provider, client_immigration_status, marital_status, sexual_orientation, religion, disability
    ))
    GROUP BY ALL
), described AS (
    FROM answers PIVOT (first(value) FOR field IN (
        gender, nationality, ethnic_origin, spoken_language, english_proficiency, employment_status, housing_status,
        housing_provider, client_immigration_status, marital_status, sexual_orientation, religion, disability
    ))
), located AS (
    SELECT DISTINCT ON (person) person, postcode, local_authority, region, ward
    FROM members
    ORDER BY coalesce(postcode IN ('Missing entry', 'Invalid entry'), true), place
), worked AS (
    SELECT person, count(DISTINCT client_reference) AS registrations, min(client_added_date) AS client_added_date,
        count(*) AS total_actions, count(DISTINCT enquiry_reference) AS total_enquiries
    FROM members JOIN fact_actions USING (client_reference)
    GROUP BY ALL
)
SELECT person AS client_reference, * EXCLUDE (person)
FROM worked JOIN described USING (person) JOIN located USING (person)
