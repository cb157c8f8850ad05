SELECT date AS month_start,
    (SELECT count(*) FROM dim_enquiry WHERE date_trunc('month', enquiry_date) = date) AS opened,
    (SELECT count(*) FROM dim_enquiry WHERE date_trunc('month', enquiry_closed_date) = date) AS closed,
    (
        SELECT count(*) FROM dim_enquiry
        WHERE enquiry_date <= last_day(date) AND (enquiry_closed_date <= last_day(date)) IS NOT TRUE
    ) AS open_at_month_end,
    (
        SELECT count(*) FROM dim_enquiry
        WHERE last_day(date) - enquiry_date > 180
            AND (enquiry_closed_date <= last_day(date)) IS NOT TRUE
    ) AS open_over_180_days
FROM dim_date
WHERE day(date) = 1
