-- Every staged interaction with each category and its postcode replaced through the maps.
WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS interaction, * FROM stage_interactions
), cleaned AS (
    SELECT interaction, map_from_entries(list((cells.field, clean))) AS clean
    FROM numbered UNPIVOT INCLUDE NULLS (typed FOR field IN (
        gender, nationality, ethnic_origin, spoken_language, employment_status, housing_status,
        housing_provider, client_immigration_status, enquiry_immigration_status, action_type,
        referral_agency, signpost_agency
    )) cells
    LEFT JOIN (SELECT * FROM listed_value_maps UNION ALL SELECT 'gender', raw, clean FROM clean_gender) maps
        ON maps.field = cells.field AND typed IS NOT DISTINCT FROM raw
    GROUP BY ALL
)
SELECT client_reference, enquiry_reference, action_date, action_time, referral_date, signpost_date,
    clean['gender'] AS gender,
    clean['nationality'] AS nationality,
    clean['ethnic_origin'] AS ethnic_origin,
    clean['spoken_language'] AS spoken_language,
    clean['employment_status'] AS employment_status,
    clean['housing_status'] AS housing_status,
    clean['housing_provider'] AS housing_provider,
    clean['client_immigration_status'] AS client_immigration_status,
    clean['enquiry_immigration_status'] AS enquiry_immigration_status,
    clean['action_type'] AS action_type,
    clean['referral_agency'] AS referral_agency,
    clean['signpost_agency'] AS signpost_agency,
    postcode, local_authority, region, ward
FROM numbered
JOIN cleaned USING (interaction)
JOIN build_locations ON original_post_code IS NOT DISTINCT FROM post_code
