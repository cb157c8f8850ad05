SELECT *
FROM listed_value_maps
WHERE field IN (
    'ethnic_origin', 'spoken_language', 'housing_status', 'housing_provider',
    'client_immigration_status', 'enquiry_immigration_status'
)
