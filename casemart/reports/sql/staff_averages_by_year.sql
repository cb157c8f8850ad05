WITH closings AS (
    SELECT closed_fy AS fy, count(*) AS closed,
        count(*) FILTER (enquiry_closed_by = 'Unknown') AS by_nobody
    FROM dated_enquiries
    WHERE fy IS NOT NULL
    GROUP BY ALL
), counted AS (
    SELECT fy, (SELECT count(*) FROM dim_staff) AS total_staff, coalesce(actions, 0) AS total_actions,
        coalesce(enquiries, 0) AS total_enquiries, coalesce(closed, 0) AS closed_enquiries,
        coalesce(by_nobody, 0) AS closed_no_staff
    FROM work_of_each_year
    FULL JOIN closings USING (fy)
)
SELECT *,
    coalesce(total_actions / nullif(total_staff, 0), 0) AS avg_actions_per_staff,
    coalesce(total_enquiries / nullif(total_staff, 0), 0) AS avg_enquiries_owned_per_staff,
    coalesce(closed_enquiries / nullif(total_staff, 0), 0) AS avg_enquiries_closed_per_staff
FROM counted
