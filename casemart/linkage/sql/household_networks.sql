-- Everyone that each live client can reach through live links between live clients.
WITH RECURSIVE live AS (
    SELECT client_id FROM crm_clients WHERE client_deleted_at IS NULL
), links AS (
    SELECT unnest([rel_client_id, rel_household_ref_id]) AS here,
        unnest([rel_household_ref_id, rel_client_id]) AS there
    FROM client_relationships
    WHERE rel_deleted_at IS NULL
), reached (client_id, here) AS (
    SELECT client_id, client_id FROM live
    UNION
    SELECT client_id, there FROM reached JOIN links USING (here) WHERE there IN (FROM live)
)
SELECT client_id, min(here) AS network_id, count(*) AS network_size FROM reached GROUP BY ALL
