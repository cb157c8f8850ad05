-- Every interaction with all that is known of its client, enquiry and actor, as entered.
WITH accounts AS (
    SELECT DISTINCT ON (account) lower(rtrim(staff_username, ' ')) AS account,
        staff_access_level, staff_primary_site AS staff_site
    FROM staff
    WHERE staff_deleted_at IS NULL
    ORDER BY staff_site DESC NULLS LAST, staff_access_level DESC NULLS LAST
), renamed AS (
    SELECT client_id AS client_reference, is_primary_client AS is_main_client,
        created_at AS client_added_date, created_by AS client_added_by,
        case_id AS enquiry_reference, case_notes AS enquiry_info,
        case_current_status AS enquiry_immigration_status, case_closed_at AS enquiry_closed_date,
        COLUMNS('^case_(date|created_by|type|owner|closed_by)$') AS 'enquiry_\1',
        COLUMNS('^case_(status_.*_date)$') AS 'current_\1',
        COLUMNS('^case_(consent_type|q._answer|.*outcome.*)$') AS '\1',
        action_date, action_by, action_type, action_deadline_date,
        action_duration_mins AS action_time, action_notes AS action_info,
        lower(rtrim(action_by, ' ')) AS account,
        lower(rtrim(action_type, ' ')) AS entered_type,
        if(entered_type = 'referral', action_referral_org, NULL) AS referral_agency,
        if(entered_type = 'referral', action_referral_date, NULL) AS referral_date,
        if(entered_type = 'signpost', action_referral_org, NULL) AS signpost_agency,
        if(entered_type = 'signpost', action_referral_date, NULL) AS signpost_date
    FROM live_interactions
)
SELECT * EXCLUDE (account, entered_type, enquiry_project_tag_2)
FROM renamed
JOIN resolve_households USING (client_reference)
JOIN enquiry_activity USING (enquiry_reference)
LEFT JOIN pivot_client_attributes USING (client_reference)
LEFT JOIN pivot_case_attributes USING (enquiry_reference)
LEFT JOIN previous_owners USING (enquiry_reference)
LEFT JOIN accounts USING (account)
