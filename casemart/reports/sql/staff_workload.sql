WITH credits (fy, name, role) AS (
    SELECT fy, action_by, 'acted' FROM dated_facts
    UNION ALL SELECT fy, enquiry_owner, 'owned' FROM dated_facts
        GROUP BY fy, enquiry_owner, enquiry_reference
    UNION ALL SELECT opened_fy, enquiry_owner, 'newly owned' FROM dated_enquiries
    UNION ALL SELECT opened_fy, enquiry_created_by, 'created' FROM dated_enquiries
    UNION ALL SELECT closed_fy, enquiry_closed_by, 'closed' FROM dated_enquiries
)
SELECT fy, name, count(*) FILTER (role = 'acted') AS actions,
    count(*) FILTER (role = 'owned') AS enquiries_owned,
    count(*) FILTER (role = 'newly owned') AS new_enquiries_owned,
    count(*) FILTER (role = 'created') AS enquiries_created,
    count(*) FILTER (role = 'closed') AS enquiries_closed,
    (SELECT count(*) FROM dim_enquiry WHERE enquiry_owner = name AND enquiry_closed_date IS NULL)
        AS enquiries_open
FROM credits
WHERE fy IS NOT NULL
GROUP BY fy, name
