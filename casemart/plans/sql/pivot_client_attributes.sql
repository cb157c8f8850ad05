-- The greatest live value of each reported field, per client.
WITH greatest_values AS (
    SELECT attr_client_id, lower(rtrim(attr_field, ' ')) AS field, max(attr_value) AS greatest_value
    FROM client_attributes
    WHERE attr_deleted_at IS NULL
    GROUP BY ALL
), by_client AS (
    SELECT attr_client_id, map_from_entries(list((field, greatest_value))) AS fields
    FROM greatest_values
    GROUP BY ALL
)
SELECT attr_client_id AS client_reference,
    fields['surname'] AS surname,
    fields['first names'] AS first_names,
    fields['date of birth'] AS date_of_birth,
    fields['nationality'] AS nationality,
    fields['gender'] AS gender,
    fields['gender at birth'] AS gender_assigned_at_birth,
    fields['ethnic origin'] AS ethnic_origin,
    fields['religion'] AS religion,
    fields['marital status'] AS marital_status,
    fields['sexual orientation'] AS sexual_orientation,
    fields['disability'] AS disability,
    fields['spoken language'] AS spoken_language,
    fields['english proficiency'] AS english_proficiency,
    fields['date of arrival'] AS date_of_arrival,
    fields['employment status'] AS employment_status,
    fields['housing status'] AS housing_status,
    fields['housing provider'] AS housing_provider,
    fields['immigration status'] AS client_immigration_status,
    fields['status date granted'] AS client_immigration_status_grant_date,
    fields['status expiry date'] AS client_immigration_status_expiry_date,
    fields['referral source'] AS inbound_referral_agency,
    fields['referral route'] AS inbound_signpost_route,
    fields['project tag'] AS client_project_tag,
    fields['mobile number'] AS mobile_number,
    fields['email'] AS email,
    fields['house number'] AS house_number,
    fields['address line 1'] AS address_line_1,
    fields['address line 2'] AS address_line_2,
    fields['post code'] AS post_code,
    fields['town'] AS town,
    fields['known as'] AS known_as,
    fields['national insurance no'] AS nino,
    fields['home office ref'] AS ho_ref_number,
    fields['asylum support ref'] AS nass_ref_number,
    fields['next of kin name'] AS next_of_kin_name,
    fields['next of kin contact'] AS next_of_kin_contact_number
FROM by_client
