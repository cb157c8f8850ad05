SELECT client_added_by AS name, count(*) AS clients,
    count(*) FILTER (len(missing) > 0) + count(*) FILTER (len(invalid) > 0) AS client_dq_errors,
    count(DISTINCT [post_code]) FILTER (postcode_failed) AS postcode_dq_errors
FROM client_signals
GROUP BY ALL
