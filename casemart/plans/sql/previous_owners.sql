-- Each case's earlier owners in ascending order, repeats kept.
SELECT hist_case_id AS enquiry_reference,
    string_agg(hist_previous_owner, ', ' ORDER BY hist_previous_owner) AS previous_owners
FROM case_ownership_history
WHERE hist_case_id IS NOT NULL
GROUP BY ALL
