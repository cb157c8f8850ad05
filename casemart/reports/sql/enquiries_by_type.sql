WITH sightings AS (
    SELECT fy, enquiry_reference, false AS opening FROM dated_facts
    UNION SELECT opened_fy, enquiry_reference, true FROM dated_enquiries WHERE opened_fy IS NOT NULL
), counted AS (
    SELECT fy, enquiry_type, count(*) FILTER (NOT opening) AS total_enquiries,
        count(*) FILTER (opening) AS new_enquiries
    FROM sightings
    JOIN dim_enquiry USING (enquiry_reference)
    GROUP BY ALL
)
SELECT *,
    coalesce(total_enquiries / nullif(sum(total_enquiries) OVER by_year, 0), 0)
        AS pct_total_enquiries,
    coalesce(new_enquiries / nullif(sum(new_enquiries) OVER by_year, 0), 0) AS pct_new_enquiries
FROM counted
WINDOW by_year AS (PARTITION BY fy)
