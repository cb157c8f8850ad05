-- Every cell of the seven yearly reports.
SELECT 'clients_served_by_year' AS report, fy, measure, value::DOUBLE AS value
FROM clients_served_by_year UNPIVOT INCLUDE NULLS (value FOR measure IN (* EXCLUDE (fy)))
UNION ALL
SELECT 'client_gender_by_year' AS report, fy, measure, value::DOUBLE AS value
FROM client_gender_by_year UNPIVOT INCLUDE NULLS (value FOR measure IN (* EXCLUDE (fy)))
UNION ALL
SELECT 'enquiry_volume_by_year' AS report, fy, measure, value::DOUBLE AS value
FROM enquiry_volume_by_year UNPIVOT INCLUDE NULLS (value FOR measure IN (* EXCLUDE (fy)))
UNION ALL
SELECT 'enquiry_status_by_year' AS report, fy, measure, value::DOUBLE AS value
FROM enquiry_status_by_year UNPIVOT INCLUDE NULLS (value FOR measure IN (* EXCLUDE (fy)))
UNION ALL
SELECT 'iaa_work_by_year' AS report, fy, measure, value::DOUBLE AS value
FROM iaa_work_by_year UNPIVOT INCLUDE NULLS (value FOR measure IN (* EXCLUDE (fy)))
UNION ALL
SELECT 'action_volume_by_year' AS report, fy, measure, value::DOUBLE AS value
FROM action_volume_by_year UNPIVOT INCLUDE NULLS (value FOR measure IN (* EXCLUDE (fy)))
UNION ALL
SELECT 'staff_averages_by_year' AS report, fy, measure, value::DOUBLE AS value
FROM staff_averages_by_year UNPIVOT INCLUDE NULLS (value FOR measure IN (* EXCLUDE (fy)))
