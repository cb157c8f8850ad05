-- The greatest live value of each reported field, per case.
WITH greatest_values AS (
    SELECT case_attr_case_id, lower(rtrim(case_attr_field, ' ')) AS field,
        max(case_attr_value) AS greatest_value
    FROM case_attributes
    WHERE case_attr_deleted_at IS NULL
    GROUP BY ALL
), by_case AS (
    SELECT case_attr_case_id, map_from_entries(list((field, greatest_value))) AS fields
    FROM greatest_values
    GROUP BY ALL
)
SELECT case_attr_case_id AS enquiry_reference,
    fields['project tag'] AS enquiry_project_tag,
    fields['project tag 2'] AS enquiry_project_tag_2,
    fields['referral source'] AS how_did_they_hear_about_us,
    fields['signpost source'] AS referral_signposting_source,
    fields['vulnerabilities'] AS vulnerabilities
FROM by_case
