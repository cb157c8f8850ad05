WITH openings AS (
    SELECT opened_fy AS fy, count(*) AS opened FROM dated_enquiries WHERE fy IS NOT NULL GROUP BY ALL
)
SELECT fy, coalesce(enquiries, 0) AS total_enquiries, coalesce(opened, 0) AS new_enquiries,
    total_enquiries - new_enquiries AS returning_enquiries,
    coalesce(new_enquiries / enquiries, 0) AS new_enquiries_pct,
    coalesce(returning_enquiries / enquiries, 0) AS returning_enquiries_pct,
    coalesce(enquiries / clients, 0) AS enquiries_per_client,
    total_enquiries / 12 AS avg_enquiries_per_month
FROM work_of_each_year
FULL JOIN openings USING (fy)
