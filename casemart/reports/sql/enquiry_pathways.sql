-- Each step from one of a client's dated enquiries to their next.
WITH steps AS (
    SELECT pairs.client_reference, lag(enquiry_type) OVER in_order AS from_type, enquiry_type AS to_type,
        enquiry_date - lag(enquiry_date) OVER in_order AS days
    FROM (SELECT DISTINCT client_reference, enquiry_reference FROM fact_actions) pairs
    JOIN dim_enquiry USING (enquiry_reference)
    WHERE enquiry_date IS NOT NULL
    WINDOW in_order AS (PARTITION BY pairs.client_reference ORDER BY enquiry_date, enquiry_reference::BIGINT)
)
SELECT from_type, to_type, count(*) AS transitions, count(DISTINCT client_reference) AS clients,
    count(*) / sum(count(*)) OVER (PARTITION BY from_type) AS pct_of_from_type, avg(days) AS avg_days_between
FROM steps
WHERE days IS NOT NULL
GROUP BY from_type, to_type
