-- One fact per staged interaction, with its action type cleaned.
SELECT client_reference, enquiry_reference, action_date,
    coalesce(action_by, 'Unknown') AS action_by, clean AS action_type, action_time,
    referral_agency, signpost_agency, staff_site,
    coalesce(enquiry_owner, 'Unknown') AS enquiry_owner,
    coalesce(enquiry_closed_by, 'Unknown') AS enquiry_closed_by
FROM stage_interactions staged
JOIN clean_action_type ON raw IS NOT DISTINCT FROM staged.action_type
