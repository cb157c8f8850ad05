WITH live AS (
    SELECT * FROM contacts WHERE action_deleted_at IS NULL
), marked AS (
    SELECT DISTINCT *, false AS surplus FROM live
    UNION ALL
    SELECT *, true FROM (SELECT * FROM live EXCEPT ALL SELECT DISTINCT * FROM live)
)
SELECT year(action_date - INTERVAL 3 MONTH)::INT AS fy, count(*) AS contacts,
    count(*) FILTER (surplus) AS surplus_contacts,
    coalesce(sum(action_duration_mins) FILTER (surplus), 0)::BIGINT AS surplus_minutes
FROM marked
GROUP BY ALL
