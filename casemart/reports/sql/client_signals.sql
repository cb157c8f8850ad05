-- Each client with the names of their missing and of their invalid demographic fields.
WITH listed AS (
    SELECT *, [
        ('gender', gender), ('nationality', nationality), ('ethnic_origin', ethnic_origin),
        ('spoken_language', spoken_language), ('english_proficiency', english_proficiency),
        ('employment_status', employment_status), ('housing_status', housing_status),
        ('housing_provider', housing_provider),
        ('client_immigration_status', client_immigration_status),
        ('marital_status', marital_status), ('sexual_orientation', sexual_orientation),
        ('religion', religion), ('disability', disability)
    ]::STRUCT(field VARCHAR, value VARCHAR)[] AS cells
    FROM dim_client
)
SELECT *,
    [cell.field FOR cell IN cells IF cell.value = 'Missing entry'] AS missing,
    [cell.field FOR cell IN cells IF cell.value = 'Invalid entry'] AS invalid,
    postcode IN ('Missing entry', 'Invalid entry') AS postcode_failed
FROM listed
