WITH quarters AS (
    SELECT fy, quarter, count(DISTINCT active) AS total_enquiries, count(opened) AS new_enquiries,
        total_enquiries - new_enquiries AS returning_enquiries
    FROM dim_date
    LEFT JOIN (
        SELECT action_date AS date, enquiry_reference AS active FROM fact_actions
        UNION ALL BY NAME SELECT enquiry_date AS date, enquiry_reference AS opened FROM dim_enquiry
    ) USING (date)
    GROUP BY fy, quarter
)
SELECT *,
    lag(COLUMNS('.*_enquiries'), 1, 0) OVER same_quarter AS '\0_last_year',
    coalesce(
        (COLUMNS('.*_enquiries') - lag(COLUMNS('.*_enquiries')) OVER same_quarter)
            / nullif(lag(COLUMNS('.*_enquiries')) OVER same_quarter, 0) + 0,
        0
    ) AS '\0_growth'
FROM quarters
WINDOW same_quarter AS (PARTITION BY quarter ORDER BY fy)
QUALIFY total_enquiries + new_enquiries > 0
    OR lag(total_enquiries + new_enquiries) OVER same_quarter > 0
