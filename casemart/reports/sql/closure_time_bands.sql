SELECT enquiry_type, closure_time_band, closure_time_band_sort, count(*) AS enquiries,
    count(*) / sum(count(*)) OVER (PARTITION BY enquiry_type) AS pct_of_type
FROM dim_enquiry
GROUP BY enquiry_type, closure_time_band, closure_time_band_sort
