WITH links AS (
    SELECT link_case_id, count(client_id) AS clients
    FROM case_client_link
    LEFT JOIN crm_clients ON client_id = link_client_id AND client_deleted_at IS NULL
    WHERE link_deleted_at IS NULL
    GROUP BY ALL
), judged AS (
    SELECT clients, CASE
        WHEN action_deleted_at IS NOT NULL THEN 'contact_deleted'
        WHEN case_id IS NULL THEN 'case_unknown'
        WHEN case_deleted_at IS NOT NULL THEN 'case_deleted'
        WHEN clients IS NULL THEN 'no_live_link'
        ELSE ['no_live_client', 'kept_once', 'kept_repeated'][least(clients, 2) + 1]
    END AS outcome
    FROM contacts
    LEFT JOIN cases ON case_id = action_case_id
    LEFT JOIN links ON link_case_id = case_id
)
SELECT outcome, count(*) AS contacts, sum(if(outcome LIKE 'kept%', clients, 0))::BIGINT AS flat_rows
FROM judged
GROUP BY ALL
