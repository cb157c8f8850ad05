-- One row per action, with the lead client of its case.
WITH leads AS (
    SELECT case_id, count(DISTINCT client_id) AS linked_clients,
        first(client_id ORDER BY is_primary_client IS TRUE DESC, client_id) AS client_reference
    FROM live_interactions
    GROUP BY ALL
)
SELECT case_id AS enquiry_reference, client_reference, linked_clients, action_date,
    action_duration_mins AS action_time,
    (sum(action_duration_mins) OVER (PARTITION BY case_id))::BIGINT AS enquiry_time
FROM contacts
JOIN leads ON case_id = action_case_id
WHERE action_deleted_at IS NULL
