WITH openings AS (
    SELECT opened_fy AS fy, count(enquiry_closed_date) AS since_closed
    FROM dated_enquiries WHERE fy IS NOT NULL GROUP BY ALL
), closings AS (
    SELECT closed_fy AS fy, count(*) AS closed, avg(enquiry_closed_date - enquiry_date) AS days
    FROM dated_enquiries WHERE fy IS NOT NULL GROUP BY ALL
), counted AS (
    SELECT *, (SELECT count(*) FROM dim_enquiry WHERE enquiry_closed_date IS NULL) AS open_enquiries
    FROM work_of_each_year
    FULL JOIN openings USING (fy)
    FULL JOIN closings USING (fy)
)
SELECT fy, coalesce(enquiries, 0) AS total_enquiries, open_enquiries,
    coalesce(closed, 0) AS closed_enquiries, coalesce(since_closed, 0) AS new_enquiries_closed,
    coalesce(open_enquiries / enquiries, 0) AS open_enquiries_pct,
    coalesce(closed / enquiries, 0) AS closed_enquiries_pct, days AS avg_days_to_closure
FROM counted
