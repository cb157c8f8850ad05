WITH pointers AS (
    SELECT 'fact_actions' AS table_name, column_name, key
    FROM (SELECT COLUMNS(*)::VARCHAR FROM fact_actions)
        UNPIVOT INCLUDE NULLS (key FOR column_name IN (*))
    UNION ALL SELECT 'dim_enquiry', column_name, key
    FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_enquiry)
        UNPIVOT INCLUDE NULLS (key FOR column_name IN (*))
    UNION ALL SELECT 'dim_client', 'client_added_by', client_added_by FROM dim_client
), relationships (table_name, column_name) AS (
    SELECT 'fact_actions', unnest([
        'client_reference', 'enquiry_reference', 'action_date', 'action_by', 'enquiry_owner',
        'enquiry_closed_by'
    ])
    UNION ALL SELECT 'dim_enquiry', unnest([
        'client_reference', 'enquiry_date', 'enquiry_closed_date', 'enquiry_owner',
        'enquiry_created_by', 'enquiry_closed_by'
    ])
    UNION ALL SELECT 'dim_client', 'client_added_by'
), judged AS (
    SELECT *, true AS present, key IS NOT NULL AND CASE
        WHEN column_name = 'client_reference' THEN key NOT IN (SELECT client_reference FROM dim_client)
        WHEN column_name = 'enquiry_reference'
            THEN key NOT IN (SELECT enquiry_reference FROM dim_enquiry)
        WHEN column_name LIKE '%date' THEN key NOT IN (SELECT date::VARCHAR FROM dim_date)
        ELSE key NOT IN (SELECT name FROM dim_staff)
    END AS dangling
    FROM pointers
)
SELECT table_name, column_name, count(present) AS row_count,
    count(present) FILTER (key IS NULL) AS null_rows, count(*) FILTER (dangling) AS unmatched_rows,
    count(DISTINCT key) FILTER (dangling) AS unmatched_keys
FROM relationships
LEFT JOIN judged USING (table_name, column_name)
GROUP BY ALL
