WITH judged AS (
    SELECT enquiry_reference,
        action_date IS NULL AS undated,
        action_date < DATE '2014-01-01' AS before_records_began,
        action_date > DATE '2026-06-30' AS in_the_future,
        action_date < enquiry_date AS before_opening,
        action_date > enquiry_closed_date AS after_closing
    FROM fact_actions
    JOIN dim_enquiry USING (enquiry_reference)
)
SELECT anomaly, count(*) AS actions, count(DISTINCT enquiry_reference) AS enquiries
FROM judged UNPIVOT (applies FOR anomaly IN (* EXCLUDE (enquiry_reference)))
WHERE applies
GROUP BY ALL
