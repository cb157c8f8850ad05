WITH by_opening AS (
    SELECT opened_fy AS fy, count(*) AS of_new
    FROM fact_actions
    JOIN dated_enquiries USING (enquiry_reference)
    WHERE fy IS NOT NULL
    GROUP BY ALL
)
SELECT fy, coalesce(actions, 0) AS total_actions, coalesce(of_new, 0) AS actions_for_new_enquiries,
    coalesce(hours, 0) AS total_action_hours, coalesce(hours / actions, 0) AS avg_action_hours,
    total_actions / 12 AS actions_per_month,
    coalesce(actions / enquiries, 0) AS actions_per_enquiry,
    coalesce(actions / clients, 0) AS actions_per_client
FROM work_of_each_year
FULL JOIN by_opening USING (fy)
