WITH entries (entity, entity_id, field, value) AS (
    SELECT 'client', attr_client_id, lower(rtrim(attr_field, ' ')), attr_value
    FROM client_attributes
    WHERE attr_deleted_at IS NULL
    UNION ALL
    SELECT 'case', case_attr_case_id, lower(rtrim(case_attr_field, ' ')), case_attr_value
    FROM case_attributes
    WHERE case_attr_deleted_at IS NULL
)
SELECT entity, entity_id, field, count(DISTINCT value) AS distinct_values, max(value) AS kept_value
FROM entries
GROUP BY ALL
HAVING distinct_values > 1
