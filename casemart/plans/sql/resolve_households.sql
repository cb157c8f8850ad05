-- The household of each live client's newest live link, or else a main applicant's own id.
SELECT client_id AS client_reference,
    coalesce(
        (
            SELECT rel_household_ref_id FROM client_relationships
            WHERE rel_client_id = client_id AND rel_deleted_at IS NULL
            ORDER BY rel_created_at DESC NULLS LAST, rel_household_ref_id DESC NULLS LAST
            LIMIT 1
        ),
        if(is_primary_client, client_id, NULL)
    ) AS household_reference
FROM crm_clients
WHERE client_deleted_at IS NULL
