-- One row per live contact, its live case, each live link of it and that link's live client.
SELECT *
FROM contacts
JOIN cases ON case_id = action_case_id
JOIN case_client_link ON link_case_id = case_id
JOIN crm_clients ON client_id = link_client_id
WHERE coalesce(action_deleted_at, case_deleted_at, link_deleted_at, client_deleted_at) IS NULL
