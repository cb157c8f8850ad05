-- Clients whose latest expiry date on record is in the 180 days from 2026-06-30.
WITH pairs AS (
    SELECT DISTINCT staged.client_reference, enquiry_reference, current_status_expiry_date AS on_enquiry,
        regexp_replace(client_immigration_status_expiry_date, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
            AS typed,
        is_iaa = 'IAA' AND staged.enquiry_closed_date IS NULL AS under_way
    FROM stage_interactions staged
    JOIN dim_enquiry USING (enquiry_reference)
), dated AS (
    SELECT *, max(greatest(on_enquiry, if(
        regexp_full_match(typed, '\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4}') AND NOT contains(typed, '0000'),
        try_strptime(typed, ['%Y-%m-%d', '%d/%m/%Y'])::DATE,
        NULL
    ))) OVER (PARTITION BY client_reference) AS expiry_date
    FROM pairs
)
SELECT client_reference, expiry_date, (expiry_date - DATE '2026-06-30')::INT AS days_left,
    (max(enquiry_reference::BIGINT) FILTER (on_enquiry = expiry_date))::VARCHAR AS enquiry_reference,
    count(*) FILTER (under_way) AS open_iaa_enquiries
FROM dated
WHERE expiry_date - DATE '2026-06-30' BETWEEN 0 AND 180
GROUP BY client_reference, expiry_date
