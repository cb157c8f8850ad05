WITH copied AS (
    SELECT action_case_id::VARCHAR AS enquiry_reference, count(*) AS timed_contacts,
        min(action_duration_mins) AS copied_minutes
    FROM contacts
    WHERE action_deleted_at IS NULL AND action_duration_mins IS NOT NULL
    GROUP BY ALL
    HAVING timed_contacts >= 3 AND copied_minutes >= 60 AND count(DISTINCT action_duration_mins) = 1
)
SELECT enquiry_reference, enquiry_owner, timed_contacts, copied_minutes, enquiry_time,
    enquiry_time // timed_contacts AS corrected_time, (enquiry_time - corrected_time) / 60 AS excess_hours,
    coalesce(excess_hours / (SELECT nullif(sum(action_time), 0) / 60 FROM fact_actions), 0) AS pct_of_total_hours
FROM copied
JOIN dim_enquiry USING (enquiry_reference)
