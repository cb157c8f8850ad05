SELECT fy, count(DISTINCT enquiry_reference) AS total_enquiries,
    count(DISTINCT enquiry_reference) FILTER (is_iaa = 'IAA') AS iaa_enquiries,
    iaa_enquiries / total_enquiries AS iaa_enquiries_pct,
    count(*) AS total_actions, count(is_iaa) AS iaa_actions,
    iaa_actions / total_actions AS iaa_actions_pct
FROM dated_facts
JOIN dim_enquiry USING (enquiry_reference)
GROUP BY fy
