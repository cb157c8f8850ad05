-- One row per staged enquiry, with its least client.
WITH enquiries AS (
    SELECT DISTINCT ON (enquiry_reference) *, enquiry_closed_date - enquiry_date AS days,
        CASE WHEN enquiry_closed_date IS NULL THEN 5 WHEN days > 180 THEN 4 WHEN days > 90 THEN 3
            WHEN days > 30 THEN 2 ELSE 1 END AS band
    FROM stage_interactions
    ORDER BY client_reference::BIGINT
)
SELECT enquiry_reference, client_reference, enquiry_date, enquiry_closed_date, enquiry_type,
    coalesce(COLUMNS('^enquiry_(created_by|owner|closed_by)$'), 'Unknown'),
    previous_owners, clean AS enquiry_immigration_status, q1_answer, q2_answer, q3_answer,
    desired_outcome, actual_outcome, outcome_reason, enquiry_project_tag,
    last_action_date, latest_deadline_date, enquiry_time, last_action_info,
    (
        SELECT max('IAA') FROM lookup_values
        WHERE is_active AND list_name = 'iaa' AND kind = 'pair'
            AND entry = enquiry_type AND target = q3_answer
    ) AS is_iaa,
    ['Under 30 days', '31 - 90 days', '91 - 180 days', 'Over 180 days', 'Open / Not yet closed'][band]
        AS closure_time_band,
    band AS closure_time_band_sort
FROM enquiries
JOIN listed_value_maps
    ON field = 'enquiry_immigration_status'
    AND raw IS NOT DISTINCT FROM enquiries.enquiry_immigration_status
