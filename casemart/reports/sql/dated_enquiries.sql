-- The enquiries with the financial years of their opening and closing.
SELECT *, year(enquiry_date - INTERVAL 3 MONTH)::INT AS opened_fy,
    year(enquiry_closed_date - INTERVAL 3 MONTH)::INT AS closed_fy
FROM dim_enquiry
