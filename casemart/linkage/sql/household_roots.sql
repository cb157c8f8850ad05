-- Each client's walk from household to household, one step at a time until it stops or repeats.
WITH RECURSIVE visited (client_reference, here) AS (
    SELECT client_reference, client_reference FROM resolve_households
    UNION
    SELECT visited.client_reference, household_reference
    FROM visited
    JOIN resolve_households step ON step.client_reference = here
), walks AS (
    SELECT visited.client_reference, count(*) - 1 AS moves,
        max(here) FILTER (here = household_reference) AS root_reference,
        bool_or(household_reference IS NULL) AS broken
    FROM visited
    LEFT JOIN resolve_households step ON step.client_reference = here
    GROUP BY ALL
)
SELECT client_reference,
    CASE WHEN root_reference IS NOT NULL THEN 'resolved' WHEN broken THEN 'broken' ELSE 'cycle' END
        AS status,
    root_reference, if(root_reference IS NULL, NULL, moves)::INT AS hops
FROM walks
