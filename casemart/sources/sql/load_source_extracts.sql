-- Live and deleted rows of every source table, each by its own deletion rule.
WITH counted (table_name, row_count, deleted_rows) AS (
    SELECT 'contacts', count(*), count(action_deleted_at) FROM contacts
    UNION ALL SELECT 'cases', count(*), count(case_deleted_at) FROM cases
    UNION ALL SELECT 'case_client_link', count(*), count(link_deleted_at) FROM case_client_link
    UNION ALL SELECT 'crm_clients', count(*), count(client_deleted_at) FROM crm_clients
    UNION ALL SELECT 'client_attributes', count(*), count(attr_deleted_at) FROM client_attributes
    UNION ALL
    SELECT 'client_relationships', count(*), count(rel_deleted_at) FROM client_relationships
    UNION ALL SELECT 'case_attributes', count(*), count(case_attr_deleted_at) FROM case_attributes
    UNION ALL SELECT 'case_ownership_history', count(*), 0 FROM case_ownership_history
    UNION ALL SELECT 'staff', count(*), count(staff_deleted_at) FROM staff
    UNION ALL
    SELECT 'lookup_values', count(*), count(*) FILTER (is_active IS NOT TRUE) FROM lookup_values
    UNION ALL SELECT 'postcode_responses', count(*), 0 FROM postcode_responses
    UNION ALL SELECT 'postcode_cache', count(*), 0 FROM postcode_cache
)
SELECT table_name, row_count, row_count - deleted_rows AS live_rows, deleted_rows FROM counted
