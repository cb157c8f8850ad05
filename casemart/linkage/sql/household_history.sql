WITH links AS (
    SELECT *, coalesce(rel_created_at::DATE, '-infinity') AS starts, coalesce(rel_deleted_at::DATE, 'infinity') AS stops
    FROM client_relationships
), turning_days AS (
    SELECT client_id, '-infinity'::DATE AS day FROM crm_clients
    UNION
    SELECT rel_client_id, unnest([starts, stops]) FROM links
), resolved AS (
    SELECT client_id, day, coalesce(
        (
            SELECT rel_household_ref_id FROM links
            WHERE rel_client_id = client_id AND starts <= day AND day < stops
            ORDER BY rel_created_at DESC NULLS LAST, rel_household_ref_id DESC NULLS LAST
            LIMIT 1
        ),
        if(is_primary_client, client_id, NULL)
    ) AS household_reference
    FROM turning_days JOIN crm_clients USING (client_id)
    WHERE client_deleted_at IS NULL AND day < 'infinity'
), moves AS (
    SELECT * FROM resolved
    QUALIFY day = '-infinity'
        OR household_reference IS DISTINCT FROM lag(household_reference) OVER (PARTITION BY client_id ORDER BY day)
), runs AS (
    SELECT *, lead(day) OVER (PARTITION BY client_id ORDER BY day) AS valid_to FROM moves
)
SELECT client_id AS client_reference, nullif(day, '-infinity') AS valid_from, valid_to, household_reference,
    (
        SELECT count(*) FROM live_interactions facts
        WHERE facts.client_id = runs.client_id AND action_date >= day AND action_date < coalesce(valid_to, 'infinity')
    ) AS total_actions
FROM runs
