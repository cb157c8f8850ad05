WITH answers AS (
    SELECT fy, enquiry_reference, unnest(['q1', 'q2', 'q3']) AS question,
        unnest([q1_answer, q2_answer, q3_answer]) AS answer
    FROM dated_facts
    JOIN dim_enquiry USING (enquiry_reference)
)
SELECT fy, question, answer, count(DISTINCT enquiry_reference) AS enquiries,
    count(DISTINCT enquiry_reference) / max(whole.enquiries) AS pct_enquiries
FROM answers
JOIN work_of_each_year whole USING (fy)
GROUP BY ALL
