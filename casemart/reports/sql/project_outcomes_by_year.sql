SELECT closed_fy AS fy, enquiry_project_tag, actual_outcome,
    count(DISTINCT enquiry_reference) AS closed_enquiries,
    closed_enquiries / sum(closed_enquiries) OVER (PARTITION BY closed_fy, enquiry_project_tag)
        AS pct_of_project,
    count(DISTINCT facts.client_reference) AS clients,
    coalesce(sum(action_time), 0) / 60 AS total_action_hours
FROM dated_enquiries
JOIN fact_actions facts USING (enquiry_reference)
WHERE closed_fy IS NOT NULL
GROUP BY closed_fy, enquiry_project_tag, actual_outcome
