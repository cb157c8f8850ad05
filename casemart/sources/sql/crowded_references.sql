WITH referring(table_name, column_name, key) AS (
    SELECT 'contacts', 'action_case_id', action_case_id FROM contacts WHERE action_deleted_at IS NULL
    UNION ALL
    SELECT 'case_client_link', unnest(['link_case_id', 'link_client_id']), unnest([link_case_id, link_client_id])
    FROM case_client_link WHERE link_deleted_at IS NULL
    UNION ALL
    SELECT 'client_attributes', 'attr_client_id', attr_client_id FROM client_attributes WHERE attr_deleted_at IS NULL
    UNION ALL
    SELECT 'client_relationships', unnest(['rel_client_id', 'rel_household_ref_id']),
        unnest([rel_client_id, rel_household_ref_id])
    FROM client_relationships WHERE rel_deleted_at IS NULL
    UNION ALL
    SELECT 'case_attributes', 'case_attr_case_id', case_attr_case_id
    FROM case_attributes WHERE case_attr_deleted_at IS NULL
    UNION ALL
    SELECT 'case_ownership_history', 'hist_case_id', hist_case_id FROM case_ownership_history
)
SELECT table_name, column_name, key, count(*) AS n_rows, n_rows / sum(n_rows) OVER same_column AS share
FROM referring
WHERE key IS NOT NULL
GROUP BY table_name, column_name, key
WINDOW same_column AS (PARTITION BY column_name)
QUALIFY 100 * n_rows >= sum(n_rows) OVER same_column
