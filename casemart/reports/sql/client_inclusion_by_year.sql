WITH membership AS (
    SELECT client_reference, unnest(['disability', 'global_majority', 'nrpf']) AS segment,
        unnest([
            disability IN (
                'Sensory Impairment', 'Mobility Impairment', 'Mental Health Disability',
                'Chronic Health Condition', 'Intellectual or Developmental Disability',
                'Other (Non-categorised)'
            ),
            ethnic_origin NOT IN (
                'White British', 'White Irish', 'White Other', 'Eastern European',
                'Declined To Disclose', 'Missing entry', 'Invalid entry'
            ),
            client_immigration_status IN (
                '(NRPF) Limited Leave to Remain (LLR)', '(NRPF) Discretionary Leave to Remain (DLR)'
            )
        ]) AS belongs
    FROM dim_client
), sized AS (
    SELECT *, count(*) FILTER (belongs) OVER (PARTITION BY segment) AS clients FROM membership
)
SELECT fy, segment, clients, count(*) FILTER (belongs) AS served_clients,
    count(*) AS total_clients_served, clients / count(*) AS clients_pct,
    served_clients / count(*) AS served_clients_pct
FROM clients_of_each_year
JOIN sized USING (client_reference)
GROUP BY fy, segment, clients
