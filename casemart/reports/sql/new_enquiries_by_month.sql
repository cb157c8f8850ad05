SELECT fy, fy_month_no, count(*) AS new_enquiries,
    count(*) / sum(count(*)) OVER (PARTITION BY fy) AS pct_new_enquiries_by_month
FROM dim_enquiry
JOIN dim_date ON date = enquiry_date
GROUP BY fy, fy_month_no
