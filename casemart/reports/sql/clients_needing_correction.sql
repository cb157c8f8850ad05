SELECT client_reference, client_added_by,
    coalesce(array_to_string(missing, ','), '') AS missing_fields,
    coalesce(array_to_string(invalid, ','), '') AS invalid_fields
FROM client_signals
WHERE len(missing) + len(invalid) > 0
