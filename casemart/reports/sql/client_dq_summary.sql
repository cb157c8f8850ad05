SELECT count(*) AS total_records_assessed,
    count(*) FILTER (len(missing) > 0) AS client_missing_entries,
    count(*) FILTER (len(invalid) > 0) AS client_invalid_entries,
    coalesce((client_missing_entries + client_invalid_entries) / nullif(count(*), 0), 0)
        AS client_dq_issues_pct
FROM client_signals
